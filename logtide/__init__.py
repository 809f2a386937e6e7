"""logtide: turn partitioned logs of JSON messages into queryable tables with Spark.

The library decodes and validates JSON records read from a message log (a Kafka
topic or a folder of log files), keeps the latest row per key in a keyed table,
counts messages in tumbling windows, publishes tables as keyed messages and reports
consumer-group progress.  Every operator is a DataFrame-to-DataFrame function; I/O
sits at the edges in ``sources``, ``sinks`` and ``streaming``.
"""

__version__ = "0.1.0"
