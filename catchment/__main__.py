"""Entry point for `python -m catchment` and `spark-submit`."""

import logging
import sys

from catchment.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("catchment").setLevel(logging.INFO)
    sys.exit(main())
