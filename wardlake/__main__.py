"""Entry point for ``python -m wardlake`` and for ``spark-submit``."""

import sys

from wardlake.cli import main

sys.exit(main())
