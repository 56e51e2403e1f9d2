"""CLI entry point for ``python -m cardsentry``."""

import sys

from cardsentry.cli import main

sys.exit(main())
