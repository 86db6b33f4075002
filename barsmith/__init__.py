"""barsmith: market time-series analytics as Spark DataFrame operators.

One long table of price bars (all tickers, all intervals) goes in; clean bars,
technical / calendar / session features, forecasts and their evaluation,
trading signals, ledger analytics, portfolio weights and data-health reports
come out.  Every operator is a function from DataFrames to a DataFrame, so a
whole job is one lazy plan that Catalyst optimises and Spark distributes.

Packages:

* ``sources``   -- readers with declared schemas, cleaning of landed tables, sinks.
* ``functions`` -- column-expression helpers (null-safe maths, calendars, sessions).
* ``operators`` -- the table operators (features, evaluation, modeling, trading, reports).
* ``plans``     -- end-to-end jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- the continuous bar-ingest job.
"""

import sys

__version__ = "0.1.0"

# Functions that run in Python workers (grouped pandas passes) are shipped by
# value, so executors need no installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
