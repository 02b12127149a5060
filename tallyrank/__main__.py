"""Entry point for ``python -m tallyrank`` and ``spark-submit tallyrank/__main__.py``."""

import sys

from tallyrank.cli import main

sys.exit(main())
