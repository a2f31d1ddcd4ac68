"""CLI entry point for ``python -m funnelmart`` and ``spark-submit``."""

import sys

from funnelmart.cli import main

sys.exit(main())
