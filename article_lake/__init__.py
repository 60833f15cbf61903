"""article_lake: ingest, validate, enrich, tier, serve and maintain a news-article table on Spark.

Every operator is a plain function from DataFrame to DataFrame (``operators``, ``functions``), so
the same code serves batch jobs (``plans``) and Structured Streaming jobs (``streaming``). Only
``sources`` and the jobs do I/O.
"""

__version__ = "0.1.0"
