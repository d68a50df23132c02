"""Spark-native weather ingest and reporting.

The package turns raw weather-service responses into typed fact tables, lands them in a dated
lake, loads landed objects under a bad-record budget with additive schema evolution, and builds
day/night forecast summaries, forecast-versus-observed comparisons and a set of observation and
forecast-quality analytics, in batch or incrementally with Structured Streaming.

Modules are plain ``DataFrame -> DataFrame`` functions (``operators``, ``functions``) with input
and output at the edges (``sources``), end-to-end jobs that take ``(spark, tables_dir)``
(``plans``) and incremental jobs (``streaming``).
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (pandas UDFs, the fetch function) is shipped by value, so
# executors run it whether or not the package is installed on them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
