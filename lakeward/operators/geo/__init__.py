"""Geospatial operators for DataFrames of points and shapes."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
