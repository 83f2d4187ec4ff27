"""Command-line entry point: ``python -m closequarters --help``."""

import sys

from closequarters.cli import main

if __name__ == "__main__":
    sys.exit(main())
