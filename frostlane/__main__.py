"""CLI entry point for `python -m frostlane` and spark-submit."""

import sys

from frostlane.cli import main

sys.exit(main())
