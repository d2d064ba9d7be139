"""Entry point for `python -m forgesight` and `spark-submit`."""

import sys

from forgesight.cli import main

if __name__ == "__main__":
    sys.exit(main())
