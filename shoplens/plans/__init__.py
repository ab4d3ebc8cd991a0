"""End-to-end jobs: ingest, crawl bookkeeping, marts and reports.

Every job has a DataFrame form (tables in, DataFrame out) and a ``run_*`` form
taking ``(spark, root)`` that reads the tables stored under ``root``.
"""
