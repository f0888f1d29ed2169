"""CLI entry point for ``python -m tablefollow`` and ``spark-submit``."""

import sys

from tablefollow.cli import main

sys.exit(main())
