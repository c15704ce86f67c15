"""CLI entry point for ``python -m lesionlake`` and ``spark-submit``."""

import sys

from lesionlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
