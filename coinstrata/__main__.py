import sys

from coinstrata.cli import main

sys.exit(main())
