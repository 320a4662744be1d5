"""eventide: operational analytics for logs, metrics and sensor readings on Apache Spark.

Every operator is a function from DataFrames to a DataFrame built on Spark SQL,
Structured Streaming or Spark ML.  The subpackages are:

* ``functions`` – column expressions: tokens, JSON leaf access, text and math helpers.
* ``sources``   – table, CSV dataset and stream readers and writers.
* ``operators`` – ingest, series, search, facets, alerts, profiling, workbench and ML.
* ``streaming`` – checkpointed stream jobs and the aggregates they keep.
* ``plans``     – ready-made jobs of ``(spark, data_dir)`` over the standard tables.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
