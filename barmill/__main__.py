"""Entry point for ``python -m barmill``; this file can also be passed to ``spark-submit``."""

import sys

from barmill.cli import main

sys.exit(main())
