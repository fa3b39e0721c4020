"""Vessel-track features, position forecasts and forecast scoring on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
