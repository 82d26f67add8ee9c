"""Daily reports, market analytics and streaming jobs over an exchange's minute price bars.

* ``functions``: column expressions for dates, times, prices, keys and identifiers.
* ``operators``: DataFrame transformations, from the daily roll-up to market statistics.
* ``models``: forecasting, classification and scoring models fitted to the bars.
* ``sources``: the CSV source folder, the report store, the ledger and partitioned tables.
* ``jobs``: idempotent batch jobs that read, transform and publish data.
* ``streaming``: Structured Streaming jobs that incrementally update stored tables.
* ``plans``: predefined queries over a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
