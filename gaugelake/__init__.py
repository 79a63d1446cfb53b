"""Equipment telemetry on Spark: from raw topic messages to alerts, audits and ML anomaly detection."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
