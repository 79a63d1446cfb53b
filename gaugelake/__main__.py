"""Entry point for `python -m gaugelake` and `spark-submit`."""

import sys

from gaugelake.cli import main

sys.exit(main())
