"""The shop's daily job: one run per crawl date, each building on the tables the run before left.

A run archives the day's crawl, loads products and snapshots, then reviews, advances the review
cursors, and refreshes both marts.  Everything it writes lies in new folders:

    {out}/products, snapshots, reviews         rows that a run added
    {out}/review_cursors, word_counts, band_sales   the whole table as a run left it
    {out}/archive                              html of crawled product pages and new review pages
    {out}/product_page_rejects, review_rejects  what a run refused, with reasons
    {out}/runs                                 one record per finished run

A run's record is written last.  It names, for each of the six tables, the folders that make up its
current version, and is all that the next run goes by.  A run that stops on the way leaves no record,
so running the date again starts from the same tables.  Running a finished date again changes nothing.

A run reads only page rows of its own date.  New review texts are matched with an index of all stored
texts, so the review history isn't read again.  After the first run, only products that got a snapshot
are summed again for the sales mart.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.keys import product_path_keys, review_path_keys
from shoplens.operators.cursor import cursor_table, fold_cursors
from shoplens.operators.extract import explode_reviews
from shoplens.operators.merge import merge_tracked
from shoplens.operators.pages import REVIEW_PAGE_KEY, counting_review_pages, parsed_review_pages
from shoplens.operators.words import count_per_product
from shoplens.plans.crawl import archive_index, archive_pages, linked_products
from shoplens.plans.ingest import (PRODUCT_COLUMNS, classify_marked, first_occurrences, marked_product_pages,
                                   reject_rows, review_rows, snapshot_rows, split_orphans)
from shoplens.plans.marts import BAND_KEYS, WORD_KEYS, price_band_sales
from shoplens.schemas import PRICE_BAND_SALES, PRODUCTS, REVIEW_CURSORS, REVIEWS, SNAPSHOTS, WORD_COUNTS
from shoplens.session import fresh_dir, stored
from shoplens.sources import store
from shoplens.sources.tables import Tables
from shoplens.sources.text_index import TextIndex

#: Tables that only grow, and tables that every run writes anew.
GROWING = {"products": PRODUCTS, "snapshots": SNAPSHOTS, "reviews": REVIEWS}
REWRITTEN = {"review_cursors": REVIEW_CURSORS, "word_counts": WORD_COUNTS, "band_sales": PRICE_BAND_SALES}
STORED_AS = {"word_counts": "word_counts_prior", "band_sales": "band_sales_prior"}
#: A table's added rows are rewritten as one folder once they lie in more than this many.
MAX_FOLDERS = 30
RUN = "crawl_date date, table_name string, added bigint, changed bigint, total bigint, folders array<string>"


class ShopTables:
    """The six tables as the newest finished run under ``out`` left them; before any run, the stored ones."""

    def __init__(self, spark: SparkSession, tables: Tables, out: str):
        self.spark, self.tables, self.out = spark, tables, out.rstrip("/")
        self.runs = store.complete_attempts(spark, f"{self.out}/runs")
        newest = self.records(self.runs[-1:]).collect()
        self.state = {row["table_name"]: row for row in newest}

    def records(self, runs: list[str]) -> DataFrame:
        """Per run and table: keys added and changed, rows afterwards, and the folders of its version."""
        paths = [f"{self.out}/runs/{store.ATTEMPT}={run}" for run in runs]
        return self.spark.read.schema(RUN).parquet(*paths) if paths else self.spark.createDataFrame([], RUN)

    def folders(self, name: str) -> list[str]:
        return list(self.state[name]["folders"]) if name in self.state else []

    def read(self, name: str, also: list[str] | None = None) -> DataFrame:
        """The current rows of table ``name``, with those in the folders ``also``."""
        schema = (GROWING | REWRITTEN)[name]
        folders = self.folders(name) + (also or [])
        written = self.spark.read.schema(schema).parquet(*folders) if folders else None
        if written is not None and name in REWRITTEN:
            return written
        first = getattr(self.tables, STORED_AS.get(name, name)).select(*schema.names)
        return first if written is None else first.unionByName(written)

    def total(self, name: str) -> int:
        return self.state[name]["total"] if name in self.state else self.read(name).count()


class _Run:
    """What one run writes; nothing of it counts before :meth:`finish`."""

    def __init__(self, shop: ShopTables, day: _dt.date):
        self.shop, self.day, self.id, self.rows = shop, day, store.new_attempt_id(), []

    def write(self, name: str, rows: DataFrame, added: str = "true", changed: str = "false") -> str:
        """Write ``rows`` of table ``name`` and note how many keys are new or changed, counted while writing."""
        seen = Observation()
        counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.expr(added)).alias("added"),
                               F.count_if(F.expr(changed)).alias("changed"))
        schema = (GROWING | REWRITTEN)[name]
        folder = store.write_attempt(counted.select(*schema.names), f"{self.shop.out}/{name}", self.id)
        found = seen.get
        before = (self.shop.folders(name), self.shop.total(name)) if name in GROWING else ([], 0)
        self.rows.append((self.day, name, found["added"], found["changed"], before[1] + found["rows"], before[0] + [folder]))
        return folder

    def refuse(self, name: str, rows: DataFrame) -> None:
        store.write_attempt(rows, f"{self.shop.out}/{name}", self.id)

    def finish(self) -> None:
        """Record the run.  From now on its folders are the current version of the six tables."""
        records = []
        for *row, folders in self.rows:
            if len(folders) > MAX_FOLDERS:
                whole = self.shop.spark.read.schema(GROWING[row[1]]).parquet(*folders)
                folders = [store.write_attempt(whole, f"{self.shop.out}/{row[1]}_joined", self.id)]
            records.append((*row, folders))
        rows = F.array(*[F.struct(*[F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v) for v in row]) for row in records])
        named = self.shop.spark.range(1).select(F.inline(rows)).toDF(*[column.split()[0] for column in RUN.split(", ")])
        store.write_attempt(named, f"{self.shop.out}/runs", self.id)


def pages_of_day(pages: DataFrame, day: _dt.date, keys=None) -> DataFrame:
    """Page rows of crawl date ``day``, whose path (read by ``keys``) names that date too."""
    rows = pages.where(F.col("crawl_date") == F.lit(day))
    return rows if keys is None else rows.where(keys(F.col("path"))["crawl_date"] == F.lit(day))


class DayPages:
    """The pages of one crawl date, parsed.  This doesn't depend on any table, so it can be done ahead."""

    def __init__(self, tables: Tables, day: _dt.date):
        self.day = day
        self.product_pages = pages_of_day(tables.product_pages, day, product_path_keys)
        self.review_pages = pages_of_day(tables.review_pages, day, review_path_keys)
        linked = linked_products(pages_of_day(tables.listing_pages, day))
        with ThreadPoolExecutor(1) as pool:
            reviews = pool.submit(stored, counting_review_pages(parsed_review_pages(self.review_pages)))
            # Products that a listing links to; only pages that rendered count.
            marked = marked_product_pages(self.product_pages)
            self.products = stored(marked.join(linked, ["crawl_date", "goods_id"], "left_semi"))
            self.crawled = self.products.where("counting")
            self.reviews = reviews.result().join(self.crawled, "goods_id", "left_semi")


def run_day(shop: ShopTables, pages: DayPages) -> str:
    """Run the daily job for the date of ``pages`` on the tables of ``shop``; returns the id of the run.

    Writes that don't wait for each other run at the same time.
    """
    spark, run = shop.spark, _Run(shop, pages.day)
    with ThreadPoolExecutor(4) as pool:
        classified, new = classify_marked(pages.products, shop.read("products"), shop.read("snapshots"), days=[pages.day])
        classified = pool.submit(stored, classified)

        # What is new in the review listings of crawled products.
        cursors = pages.crawled.select("goods_id").distinct().join(shop.read("review_cursors"), "goods_id", "left")
        folded = stored(fold_cursors(pages.reviews, cursors))
        kept = pages.reviews.join(folded.where(F.col("kind") == "page").select(*REVIEW_PAGE_KEY), REVIEW_PAGE_KEY, "left_semi")
        archived = pool.submit(archive_pages, archive_index(pages.crawled, kept), pages.product_pages, pages.review_pages,
                               f"{shop.out}/archive")

        # Products, then their snapshots.
        new_products = run.write("products", new.select(*PRODUCT_COLUMNS))
        classified = classified.result()
        refused = [pool.submit(run.refuse, "product_page_rejects", reject_rows(classified))]
        new_snapshots = run.write("snapshots", snapshot_rows(classified))

        # Reviews of known products, each text once.
        products = shop.read("products", [new_products])
        accepted, orphans = split_orphans(explode_reviews(kept, REVIEW_PAGE_KEY), products)
        refused.append(pool.submit(run.refuse, "review_rejects", orphans))
        texts = TextIndex(spark, f"{shop.out}/review_texts")
        if not shop.runs:
            texts.add(shop.read("reviews"), run.id)
        fresh = texts.without_stored(first_occurrences(accepted, ["content"]), [*shop.runs, run.id])
        new_reviews = spark.read.schema(REVIEWS).parquet(run.write("reviews", review_rows(fresh)))
        indexed = pool.submit(texts.add, new_reviews, run.id)

        # Cursors, once their pages are archived, and the marts.
        archived.result()
        never = F.lit("1990-01-01").cast("date")
        before = shop.read("review_cursors").select("goods_id", *[F.coalesce(c, never).alias(c) for c in REVIEW_CURSORS.names[1:]])
        added_up = lambda old, new: F.struct((old["count"] + new["count"]).alias("count"))
        snapshots = shop.read("snapshots", [new_snapshots])
        if shop.runs:
            touched = (spark.read.schema(SNAPSHOTS).parquet(new_snapshots).select("goods_id")
                       .union(spark.read.schema(PRODUCTS).parquet(new_products).select("goods_id")).distinct())
            snapshots = snapshots.join(touched, "goods_id", "left_semi")
        merged = {
            "review_cursors": merge_tracked(before, cursor_table(folded, cursors), ["goods_id"]),
            "word_counts": merge_tracked(shop.read("word_counts"), count_per_product(new_reviews), WORD_KEYS, added_up),
            "band_sales": merge_tracked(shop.read("band_sales"), price_band_sales(products, snapshots), BAND_KEYS)}
        written = [pool.submit(run.write, name, rows, "_added", "_changed") for name, rows in merged.items()]
        for job in [indexed, *refused, *written]:
            job.result()
    run.finish()
    return run.id


def run_dates(spark: SparkSession, tables: Tables, out: str, dates: list[_dt.date] | None = None) -> DataFrame:
    """Run the daily job for ``dates`` (default: all with listing pages) in order, from the state under ``out``.

    Returns, per date and table: keys added, earlier keys changed, and rows afterwards.
    """
    if dates is None:
        dates = [row[0] for row in tables.listing_pages.select("crawl_date").distinct().collect()]
    done = []
    with ThreadPoolExecutor(1) as ahead:
        parsed = [ahead.submit(DayPages, tables, day) for day in sorted(dates)[:1]]
        for n in range(1, len(dates) + 1):
            pages = parsed.pop().result()
            parsed += [ahead.submit(DayPages, tables, day) for day in sorted(dates)[n:n + 1]]
            done.append(run_day(ShopTables(spark, tables, out), pages))
    return ShopTables(spark, tables, out).records(done).drop("folders")


def run_daily_loads(spark: SparkSession, root: str, crawl_date: str | None = None, out: str | None = None) -> DataFrame:
    """Run the shop's daily job date by date, or for one date, and report what each run did to each table.

    ``out`` is the folder of earlier runs to go on from; by default a new one.
    """
    dates = None if crawl_date is None else [_dt.date.fromisoformat(crawl_date)]
    return run_dates(spark, Tables(spark, root), out or fresh_dir(spark, "daily"), dates)
