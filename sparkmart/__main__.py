"""Entry point for ``python -m sparkmart`` and ``spark-submit``."""

import sys

from sparkmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
