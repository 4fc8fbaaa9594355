"""CLI entry point. Run ``python -m orderloom``, or pass this file to ``spark-submit``."""

import sys

from orderloom.cli import main

sys.exit(main())
