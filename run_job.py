"""Entry point for ``spark-submit``; takes the same arguments as ``python -m roadledger``."""

import sys

from roadledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
