"""barwise: trading-signal analytics on Spark.

Functions that run in Python workers (the grouped pandas scans) are pickled by value, so executors do
not need the package installed to run them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
