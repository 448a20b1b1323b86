"""Entry point for ``python -m styledrift`` and ``spark-submit``."""

from styledrift.cli import main

if __name__ == "__main__":
    main()
