"""loglens: log analytics on Spark.

Log entries are rows of ``(ts BIGINT epoch nanoseconds, value STRING)``. The
package reads them from a log-query HTTP service (batch and Structured
Streaming sources), from archived query responses, or from stored log tables,
and runs label selection, time-range filters, tokenizing and word counts, plus
a set of operational jobs over the same data, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship loglens code inside pickled functions and data sources.

    Python workers then need no installed copy of the package, wherever the
    driver process was started.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
