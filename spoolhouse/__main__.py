"""Entry point for ``python -m spoolhouse`` and ``spark-submit``."""

import sys

from spoolhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
