"""CLI entry point for ``python -m mandilake`` and ``spark-submit mandilake/__main__.py``."""

import sys

from mandilake.cli import main

if __name__ == "__main__":
    sys.exit(main())
