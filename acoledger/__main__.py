import sys

from acoledger.cli import main

sys.exit(main())
