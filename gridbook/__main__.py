"""Entry point for `python -m gridbook` and spark-submit."""

import sys

from gridbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
