"""Spark-native analytics for retail invoice lines.

The package turns raw invoice lines into clean lines, nets cancellations out
against earlier purchases, builds baskets, mines product descriptions for
keywords, clusters products into categories, describes customers by how they
spend, groups them into segments and trains classifiers that place a new
customer in a segment.  Every step is a DataFrame-in, DataFrame-out function
that runs on Spark; only bounded state (vocabularies, centroids, model
coefficients, metrics) ever reaches the Spark driver.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Spark tasks (the Pandas batch
# functions) are shipped with the task by value, so executors need only
# PySpark, NumPy and pandas installed, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
