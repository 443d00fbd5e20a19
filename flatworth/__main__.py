"""CLI entry point for ``python -m flatworth`` and ``spark-submit flatworth/__main__.py``."""

import sys

from flatworth.cli import main

if __name__ == "__main__":
    sys.exit(main())
