import sys

from monthfold.cli import main

sys.exit(main())
