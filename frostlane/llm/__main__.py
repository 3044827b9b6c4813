"""Run the corpus commands as `python -m frostlane.llm` or through spark-submit."""

import sys

from frostlane.llm.cli import main

sys.exit(main())
