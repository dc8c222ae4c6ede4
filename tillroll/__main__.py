"""Entry point for ``python -m tillroll``. This file can also be passed to ``spark-submit``."""

import sys

from tillroll.cli import main

if __name__ == "__main__":
    sys.exit(main())
