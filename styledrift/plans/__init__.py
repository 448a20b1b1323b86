"""End-to-end jobs: each reads its input from storage, composes operators, and writes its results."""
