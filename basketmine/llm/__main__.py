"""Entry point for ``python -m basketmine.llm`` and ``spark-submit``."""

import sys

from basketmine.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
