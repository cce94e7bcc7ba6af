"""CLI entry point for ``python -m scanhouse`` and ``spark-submit``."""

import sys

from scanhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
