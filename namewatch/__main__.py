"""Entry point for `python -m namewatch` and for spark-submit."""

import sys

from namewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
