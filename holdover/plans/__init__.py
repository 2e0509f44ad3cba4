"""Built-in reports and jobs.

Each takes a SparkSession and a directory containing the tables described in
:mod:`holdover.sources.tables`, and returns a DataFrame. Jobs that persist data write to a
new directory under ``spark.checkpoint.dir`` unless an ``output`` location is given.

The ``sql`` directory holds DuckDB reference queries for many of them, which tests use to verify results.
"""
