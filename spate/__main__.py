"""Entry point for ``python -m spate`` and ``spark-submit``."""

import sys

from spate.cli import main

if __name__ == "__main__":
    sys.exit(main())
