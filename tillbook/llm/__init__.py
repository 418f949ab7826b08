"""Text corpus preparation for language-model training: filtering, deduplication, scanning, search and packing.

This package is separate from the retail jobs. It uses their shared helpers, but none of them depend on it.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
