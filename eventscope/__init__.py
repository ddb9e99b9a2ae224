"""eventscope: event-time analytics for clickstreams, web logs, logins and orders on Apache Spark.

The package answers three kinds of question over tables and streams:

* which keys are most frequent in each sliding event-time window (hot items, hot URLs);
* where one event directly follows another within a time limit (repeated login failures);
* whether an event is followed by another in time, or times out (order payment).

Layout:

* ``functions`` - column expressions (trimming, strict integer and log-time parsing, window ends).
* ``sources``   - typed readers and line parsers for the raw inputs, plus table sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (windowed counts, top-N, sequence
  matching, bursts, running maxima, heavy hitters, data-quality checks, leaderboards).
* ``plans``     - the batch jobs and queries, each a function of ``(spark, tables_dir)``.
* ``streaming`` - the same jobs on Structured Streaming, with watermarks and keyed state.
"""

__version__ = "0.1.0"


def ship_code_by_value() -> None:
    """Let Python workers run this package's functions without the package installed on them.

    Functions handed to ``mapInPandas`` or ``applyInPandasWithState`` are pickled; registering the
    package makes Spark's pickler carry their code instead of an import path. Installing the package
    on every worker (or passing it with ``--py-files``) works as well and makes this a no-op in effect.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
