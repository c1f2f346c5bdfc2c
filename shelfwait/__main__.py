"""Entry point for ``python -m shelfwait`` and ``spark-submit``."""

import sys

from shelfwait.cli import main

if __name__ == "__main__":
    sys.exit(main())
