"""Jobs: each reads a data folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, data_dir, **params)``; ``data_dir`` holds one
``<table>.parquet`` per table. Jobs that store tables write below the shared
folder named by ``spark.checkpoint.dir``.
"""
