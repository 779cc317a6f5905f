"""kestrel: customer, ranking, experiment and recommendation analytics on Spark DataFrames.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame`` that reads
the raw parquet tables under ``data_dir`` and declares its work with the
DataFrame API, so Catalyst plans the scans, shuffles and joins.
"""

__version__ = "0.1.0"
