"""CLI entry point: `python -m bidloom --help`."""

import sys

from bidloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
