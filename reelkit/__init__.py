"""reelkit: catalog analytics and recommendation jobs on Spark.

The library reads a movie catalog, its enrichment, landed provider documents
and a stream of user ratings, and runs every computation as a Spark
DataFrame or Spark ML job: cleaning, statistics, splits, search,
recommendation, rule mining, clustering, projection, model training and
scoring, evaluation and streaming ingestion.

Layout:

- ``reelkit.sources``   table schemas, readers, writers, provider landing
- ``reelkit.functions`` column expressions shared by the operators
- ``reelkit.operators`` DataFrame -> DataFrame building blocks
- ``reelkit.plans``     jobs that read a folder of tables and compose operators
- ``reelkit.streaming`` Structured Streaming jobs over the ratings feed
"""

__version__ = "0.1.0"
