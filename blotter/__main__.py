"""``python -m blotter JOB TABLES_DIR`` runs one job (see ``blotter.jobs``)."""

import sys

from blotter.jobs import main

sys.exit(main())
