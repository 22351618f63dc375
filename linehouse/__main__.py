import sys

from linehouse.cli import main

sys.exit(main())
