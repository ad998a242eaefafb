"""Cloud-cost analytics on Apache Spark: cleaning, waste signals, reports, anomalies, forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so that this package does not
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
