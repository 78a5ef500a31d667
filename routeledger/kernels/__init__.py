"""NumPy kernels that run inside Spark tasks, each on a bounded batch of data grouped by Spark.

The modules are pickled by value and shipped with the tasks, so executors need NumPy and PyArrow but not this package.
"""

from pyspark import cloudpickle

from routeledger import search_params
from routeledger.kernels import connectivity, evolution, legs, paths, tours, zoning

for _module in (search_params, connectivity, evolution, legs, paths, tours, zoning):
    cloudpickle.register_pickle_by_value(_module)
