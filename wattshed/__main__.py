import sys

from wattshed.cli import main

sys.exit(main())
