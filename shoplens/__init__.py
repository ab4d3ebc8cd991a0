"""shoplens: Spark jobs that turn crawled shop pages into a product warehouse and its marts.

Layout:
    sources/    table readers with declared schemas, page-file readers, JDBC, archive writer
    functions/  column expressions (prices, counts, dates, ids, text) built from pyspark.sql.functions
    operators/  DataFrame -> DataFrame building blocks (extraction, dedupe, top-k, merges, cursors)
    plans/      end-to-end jobs and reports over the warehouse tables
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
