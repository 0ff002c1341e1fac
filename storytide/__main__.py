"""Entry point for ``python -m storytide`` and ``spark-submit``."""

import sys

from storytide.cli import main

if __name__ == "__main__":
    sys.exit(main())
