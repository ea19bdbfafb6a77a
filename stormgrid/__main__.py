import sys

from stormgrid.cli import main

sys.exit(main())
