"""The daily job over two dates: every run builds on the one before, and repeating one changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators.merge import merge_tracked
from shoplens.plans import daily
from shoplens.session import fresh_dir
from shoplens.sources.tables import Tables
from shoplens.sources.text_index import TextIndex

from conftest import rows

DATES = [dt.date(2024, 7, 5), dt.date(2024, 7, 12)]


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    tables, out = Tables(spark, f"{data_dir}/sf0.001"), fresh_dir(spark, "test-daily")
    report = sorted(rows(daily.run_dates(spark, tables, out, DATES)))
    return tables, out, report


def test_report_and_tables_agree(spark, loaded):
    tables, out, report = loaded
    shop = daily.ShopTables(spark, tables, out)
    keys = {"products": ["goods_id"], "snapshots": ["mutable_goods_info_id"], "reviews": ["review_id"],
            "review_cursors": ["goods_id"], "word_counts": ["goods_id", "word"], "band_sales": ["goods_id", "price_range"]}
    assert [(day, name) for day, name, *_ in report] == [(day, name) for day in DATES for name in sorted(keys)]
    for name, key in keys.items():
        added = sum(r[2] for r in report if r[1] == name)
        before = getattr(tables, daily.STORED_AS.get(name, name)).count()
        after = shop.read(name)
        total = next(r[4] for r in report if r[:2] == (DATES[-1], name))
        assert before + added == total == after.count() == after.select(*key).distinct().count()
    assert sum(r[2] for r in report if r[1] == "reviews") > 0


def test_a_stopped_run_leaves_no_trace_and_a_repeated_one_changes_nothing(spark, loaded, monkeypatch):
    tables, out, report = loaded
    monkeypatch.setattr(daily, "MAX_FOLDERS", 1)

    def stop(self):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(daily._Run, "finish", stop)
        with pytest.raises(RuntimeError):
            daily.run_dates(spark, tables, out, [dt.date(2024, 7, 22)])
    before = {r[1]: r[4] for r in report if r[0] == DATES[-1]}
    again = daily.run_dates(spark, tables, out, DATES[-1:]).collect()
    assert {r["table_name"]: (r["added"], r["changed"], r["total"]) for r in again} == {n: (0, 0, t) for n, t in before.items()}
    shop = daily.ShopTables(spark, tables, out)
    assert {name: shop.read(name).count() for name in before} == before
    assert len(shop.folders("reviews")) == 1
    # The stopped run had put texts of its own into the index; they don't count.
    assert daily.run_dates(spark, tables, out, [dt.date(2024, 7, 22)]).where("table_name = 'reviews'").first()["added"] > 0


def test_matching_new_texts_moves_no_stored_text(spark):
    path = fresh_dir(spark, "test-index")
    reviews = spark.createDataFrame([(text,) for text in ["a", "b", None]], "content string")
    TextIndex(spark, path, buckets=4).add(reviews, "one")
    index = TextIndex(spark, path)
    index.add(spark.createDataFrame([("c",)], "content string"), "two")
    new = spark.createDataFrame([("b",), ("c",), ("d",)], "content string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        both = index.without_stored(new, ["one", "two"])
        plan = both._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        assert rows(both) == [("d",)]
        assert rows(index.without_stored(new, ["one"])) == [("c",), ("d",)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_merge_counts_new_and_changed_keys(spark):
    old = spark.createDataFrame([(1, 1), (2, None), (3, 3)], "k int, v int")
    new = spark.createDataFrame([(2, None), (3, 4), (4, None)], "k int, v int")
    merged = merge_tracked(old, new, ["k"])
    assert rows(merged) == [(1, 1, False, False), (2, None, False, False), (3, 4, False, True), (4, None, True, False)]
    added = merge_tracked(old, new, ["k"], lambda a, b: F.struct((a["v"] + b["v"]).alias("v")))
    assert rows(added.select("k", "v")) == [(1, 1), (2, None), (3, 7), (4, None)]
