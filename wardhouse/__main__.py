"""CLI entry point for ``python -m wardhouse``."""

import sys

from wardhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
