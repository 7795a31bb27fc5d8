"""CLI entry point for ``python -m pagetide``."""

import sys

from pagetide.cli import main

sys.exit(main())
