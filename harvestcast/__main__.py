"""Entry point for `python -m harvestcast` and spark-submit."""

import sys

from harvestcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
