"""``python -m tapline <command> ...`` runs the command-line entry point."""

import sys

from tapline.cli import main

sys.exit(main())
