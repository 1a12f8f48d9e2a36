"""topiq: content, topic and time-series analytics on Spark.

Every job is a function from DataFrames to DataFrames built on Spark SQL and
MLlib.  ``topiq.plans`` holds the jobs that read a folder of Parquet tables,
``topiq.operators`` the reusable DataFrame operators, ``topiq.functions`` the
column expressions, ``topiq.sources`` the readers and scoped writers and
``topiq.streaming`` the incremental versions of the import and sensor jobs.
"""

__version__ = "0.1.0"
