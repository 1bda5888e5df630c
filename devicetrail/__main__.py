"""CLI entry point for ``python -m devicetrail`` and ``spark-submit``."""

import sys

from devicetrail.cli.parser import main

if __name__ == "__main__":
    sys.exit(main())
