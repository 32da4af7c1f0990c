"""CLI entry point for ``python -m payrel``."""

import sys

from payrel.cli import main

sys.exit(main())
