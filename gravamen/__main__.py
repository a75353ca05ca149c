"""CLI entry point for ``python -m gravamen`` and ``spark-submit``."""

import sys

from gravamen.cli import main

sys.exit(main())
