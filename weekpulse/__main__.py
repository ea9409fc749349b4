"""Entry point for ``python -m weekpulse`` and ``spark-submit``."""

import sys

from weekpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
