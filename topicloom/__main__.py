"""Entry point for ``python -m topicloom`` and for ``spark-submit``."""

import sys

from topicloom.cli import main

sys.exit(main())
