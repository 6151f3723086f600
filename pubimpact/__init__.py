"""Research impact analytics on Spark.

Ingests index records, stored article pages and paper messages, and produces scored papers,
quarterly reports and trends per subject class.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the HTML and ZIP helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
