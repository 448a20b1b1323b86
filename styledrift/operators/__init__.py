"""DataFrame-to-DataFrame operators. They take column names as arguments and are independent of storage locations."""
