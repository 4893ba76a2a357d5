"""Entry point for ``python -m claimsift`` and ``spark-submit``."""

import sys

from claimsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
