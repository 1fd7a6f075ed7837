"""Entry point for ``python -m tallyfold`` and ``spark-submit``."""

import sys

from tallyfold.cli import main

sys.exit(main())
