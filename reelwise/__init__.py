"""reelwise: ratings analytics and movie recommendation on Spark DataFrames.

Modules
-------
functions   Column helpers (rating validity, id padding, text, vectors, hashing).
sources     Typed readers for the service's tables and raw inputs (export lines,
            stored service replies, poster files).
operators   DataFrame -> DataFrame building blocks (ingest, analytics, factor
            models, blocked top-k scoring, images, similarity).
plans       One job per named query: reads a data folder, returns a DataFrame.
streaming   Structured Streaming jobs (running rating statistics, profile upserts).
"""

__version__ = "0.1.0"
