"""CLI entry point for `python -m peerlake` and `spark-submit peerlake/__main__.py`."""

import sys

from peerlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
