import sys

from saldomart.cli import main

sys.exit(main())
