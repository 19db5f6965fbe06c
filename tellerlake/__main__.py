"""CLI entry point. Run with ``python -m tellerlake`` or pass this file to ``spark-submit``."""

import sys

from tellerlake.cli import main

sys.exit(main())
