"""Entry point for ``python -m stridemill`` and ``spark-submit``."""

import sys

from stridemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
