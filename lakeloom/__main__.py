"""Entry point for `python -m lakeloom` and for spark-submit."""

import sys

from lakeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
