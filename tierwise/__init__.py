"""Customer analytics for retail sales ledgers, on Spark.

The package cleans invoice lines, nets refunds, computes each customer's recency, frequency and
monetary value (RFM), profiles sales, compares clustering models and assigns Gold, Silver and
Bronze tiers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle executor-side helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
