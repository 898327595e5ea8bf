"""Relate indoor environmental complaints to the demographics of their areas.

The package cleans raw complaint exports, counts complaints per area and
category, profiles census areas (race shares, binned mean and median age),
joins both sides into per-capita rates and fits a regularized regression,
all as Spark DataFrame and MLlib operations.
"""

from pyspark import cloudpickle

# Functions of this package travel to the executors inside each job, so workers need no copy of it.
cloudpickle.register_pickle_by_value(__import__(__name__))
