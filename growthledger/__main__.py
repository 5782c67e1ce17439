import sys

from growthledger.cli import main

sys.exit(main())
