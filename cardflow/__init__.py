"""cardflow: card-transaction processing and reporting on Apache Spark.

Transactions arrive as CSV exports, topic messages or landing files. The
library reads them, sets aside fraudulent, failed, online and unreadable ones,
converts dollar amounts to Vietnamese dong, stores the processed rows as CSV on
any Hadoop-compatible file system, and reports transaction count and value by
day, month and year. Every transform is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function, so the same code serves batch and streaming
plans.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python functions defined here (pandas UDFs, grouped-map functions) are
    # sent to executors by value, so workers need not have the package
    # installed or on their path.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
