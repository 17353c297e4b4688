import sys

from wattshed.llm.cli import main

sys.exit(main())
