"""CLI entry point for ``python -m querywake`` and ``spark-submit``."""

import sys

from querywake.cli import main

if __name__ == "__main__":
    sys.exit(main())
