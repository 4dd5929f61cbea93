"""clickscope: clickstream analytics for an online shop, built on Spark DataFrames.

The package turns a shop's raw logs -- user actions, user/city/product
dimensions, an ad-click message log and report requests -- into reports:
category and session rankings, page-flow conversion, per-area product
rankings, an ad-click blacklist and a family of supporting counts,
sketches, graph and model jobs.

Layout:
    sources/    typed readers and writers (parquet, catalog tables, JDBC, Kafka)
                and work folders under the session's checkpoint folder
    functions/  column expressions (id-list splitting, percent text, message decoding)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs taking (spark, data_dir)
    streaming/  Structured Streaming jobs, replay-safe keyed state tables and the query runner

Run a job from the command line with ``python -m clickscope <module.job> <data_dir>``.
"""

__version__ = "0.1.0"
