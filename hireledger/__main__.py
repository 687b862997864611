"""Entry point for ``python -m hireledger`` and ``spark-submit``."""

import sys

from hireledger.cli import main

sys.exit(main())
