"""Entry point for `spark-submit`; takes the same arguments as `python -m growthledger`."""

import sys

from growthledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
