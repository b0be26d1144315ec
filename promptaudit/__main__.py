"""CLI entry point for `python -m promptaudit` and `spark-submit`."""

import sys

from promptaudit.cli import main

if __name__ == "__main__":
    sys.exit(main())
