"""CLI entry point for ``python -m ledgertide`` and ``spark-submit``."""

import sys

from ledgertide.cli import main

if __name__ == "__main__":
    sys.exit(main())
