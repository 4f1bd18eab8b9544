"""quire: text mining of large book corpora on Spark.

The library turns delivered book lines into clean, ordered line tables,
token tables, word counts, sentiment summaries, document-term matrices,
topic models and the reports built on them. Every job is a DataFrame
transformation that Spark plans, partitions and shuffles; Python runs only
small per-batch helpers where Spark has no built-in operator.

Layout:

- ``quire.sources``: table schemas, readers and the ingest job.
- ``quire.functions``: column expressions (word pattern, hashes, text
  normalisation).
- ``quire.operators``: DataFrame-to-DataFrame operators (line order,
  tokenisers, counts, sentiment, matrices, topic models, reports).
- ``quire.plans``: ready-made jobs over a folder of tables, each a function
  of ``(spark, tables_dir)``.
- ``quire.streaming``: Structured Streaming versions of the ingest, edit and
  counting jobs.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
