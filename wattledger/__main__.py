"""CLI entry point for ``python -m wattledger``."""

import sys

from wattledger.cli import main

sys.exit(main())
