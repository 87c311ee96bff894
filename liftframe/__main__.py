"""CLI entry point. Run ``python -m liftframe`` or pass this file to spark-submit."""

import sys

from liftframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
