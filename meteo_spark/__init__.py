"""Batch and streaming weather analytics on PySpark.

Transformations take and return DataFrames. Jobs that persist tables take a
:class:`~meteo_spark.sources.warehouse.Warehouse`. Every ``run_*`` function takes a SparkSession and a
directory of input tables, runs one job end to end, and returns its result.
"""

__version__ = "0.1.0"
