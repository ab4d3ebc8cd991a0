"""Streams split over several files and a restart from the checkpoint end equal to their batch forms."""

import pytest
from pyspark.sql import functions as F
from shoplens.streaming import queries as S
from shoplens.schemas import SNAPSHOTS

from conftest import rows


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per call, into ``folder``; yields after each file."""
    split = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        split.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        yield p


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _stream(spark, landing):
    return S.stream_table(spark, landing, SNAPSHOTS, max_files=1)


@pytest.fixture(scope="module")
def snaps(spark, data_dir):
    # Backfilled rows (oldest created_at) land last, as in the stored file.
    return spark.read.parquet(f"{data_dir}/odd/snapshots.parquet")


def _land_by_day(df, folder, newest_first=True):
    """Write one file per group of crawl days, newest days first, yielding after each file."""
    days = sorted({r["crawl_date"] for r in df.select("crawl_date").distinct().collect()}, reverse=newest_first)
    groups = [days[i::3] for i in range(3)]
    for i, group in enumerate(groups):
        df.where(F.col("crawl_date").isin(group)).coalesce(1).write.mode("append").parquet(folder)
        yield i


def test_a_batch_writes_only_the_pages_it_changes():
    import datetime as dt

    import pandas as pd

    from shoplens.streaming.listing_state import ListingPages

    class Value:
        row = None
        exists = lambda self: self.row is not None
        get = lambda self: self.row

        def update(self, row):
            self.row = row

    class Map(dict):
        written = 0
        containsKey, getValue, iterator = dict.__contains__, dict.__getitem__, lambda self: iter(self.items())

        def updateValue(self, key, value):
            self.written += 1
            self[key] = value

    class Handle:
        getValueState = lambda self, name, schema: Value()
        getMapState = lambda self, name, key, value: Map()

    day, pages = dt.date(2024, 7, 1), ListingPages()
    pages.init(Handle())
    columns = ["crawl_date", "page_num", "path", "fetched_at", "html_len", "html_md5", "head_date", "empty", "start_cursor"]
    batch = lambda *rows: list(pages.handleInputRows((1, "style"), iter([pd.DataFrame(rows, columns=columns)]), None))
    one, two = (day, 1, "p1", "t1", 5, "a", day, False, None), (day, 2, "p2", "t1", 5, "a", None, True, None)
    assert batch(one)[0]["cursor"].tolist() == [None, dt.date(1990, 1, 1)]
    assert batch(one, two)[0]["cursor"].tolist() == [None, day] and pages.pages.written == 2
    assert batch(one, two) == [] and pages.pages.written == 2
