"""CLI entry point for ``python -m doseledger`` and ``spark-submit``."""

import sys

from doseledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
