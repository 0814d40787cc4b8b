"""CLI entry point for ``python -m strandwork`` and ``spark-submit``."""

import sys

from strandwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
