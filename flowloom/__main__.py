"""Entry point for ``python -m flowloom`` and ``spark-submit``."""

import sys

from flowloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
