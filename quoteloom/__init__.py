"""Spark pipelines for daily stock quotes: from a paginated API, via histories and a topic, to stores and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's UDFs by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
