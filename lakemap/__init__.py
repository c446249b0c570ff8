"""lakemap: table-level lineage for a layered (bronze, silver, gold) data lake, on Spark.

The library reads SQL scripts as rows of a DataFrame, extracts the tables each
script reads with built-in Spark expressions, and builds the lake's
source-to-target edge list, per-layer stage reports, a catalog column
inventory, graph analyses of the lineage and incremental maintenance from a
change feed.  Every job is a lazy DataFrame plan that runs on the cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few Python helpers that run inside tasks (vectorized UDFs) are shipped
# with the task itself, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
