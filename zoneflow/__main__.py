"""``python -m zoneflow``: see :mod:`zoneflow.cli`."""

import sys

from zoneflow.cli import main

sys.exit(main())
