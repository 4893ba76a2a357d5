"""Run a corpus job: python -m claimsift.llm --help."""

import sys

from claimsift.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
