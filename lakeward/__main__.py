"""CLI entry point for ``python -m lakeward`` and ``spark-submit``."""

import sys

from lakeward.cli import main

sys.exit(main())
