"""Entry point for `python -m factorloom` and spark-submit."""

import sys

from factorloom.cli import main

sys.exit(main())
