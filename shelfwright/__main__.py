"""Entry point for ``python -m shelfwright`` and for ``spark-submit``."""

import sys

from shelfwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
