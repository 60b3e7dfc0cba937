"""Entry point for ``python -m profitloom``, also usable as the ``spark-submit`` script."""

import sys

from profitloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
