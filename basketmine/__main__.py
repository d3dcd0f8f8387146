"""Entry point for ``python -m basketmine`` and ``spark-submit``."""

import sys

from basketmine.cli import main

if __name__ == "__main__":
    sys.exit(main())
