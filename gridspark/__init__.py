"""gridspark: power-grid telemetry analytics on Spark DataFrames and Structured Streaming.

Subpackages:

* ``sources``   -- typed readers for the grid tables, CSV line parsers, event codecs, sinks.
* ``functions`` -- column expressions shared by every job (parsing, rounding, time buckets).
* ``operators`` -- DataFrame -> DataFrame transforms; they never read, write or collect,
                   so the same code runs on batch and streaming inputs.
* ``plans``     -- jobs of (spark, data_root) that read the tables, run operators and
                   write results; each returns the result as a DataFrame.
* ``streaming`` -- continuous monitoring queries over the event log.
"""

__version__ = "0.1.0"
