"""quarry: exploratory analysis of market quotes, taxi trips and regional
income panels as composable PySpark DataFrame operators.

Layout
------
``sources``    CSV and Parquet scans, sinks and landing jobs.
``functions``  Column-level helpers (paths, parsing, calendars, measures).
``operators``  DataFrame-in / DataFrame-out relational building blocks.
``models``     Feature preparation and Spark MLlib models with tabular results.
``plans``      End-to-end jobs over named tables, each ``(spark, base_dir)``.
``streaming``  Structured Streaming jobs that keep tables current.

Operators never create a session or change its settings; the caller owns
the ``SparkSession``.
"""

__version__ = "0.1.0"
