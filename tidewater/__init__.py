"""tidewater: keyed, windowed and running analytics over text and event feeds on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` transforms (``operators``,
``functions``), readers and writers (``sources``, ``sinks``), end-to-end batch jobs over
stored tables (``plans``) and the same jobs wired to Structured Streaming (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "sinks", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside tasks (pandas window functions, partition
# scans) are shipped to executors by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
