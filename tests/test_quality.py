"""Schema and foreign-key enforcement on hand-made rows, including malformed ones."""

from shoplens.operators.quality import enforce_foreign_key, enforce_schema
from shoplens.schemas import PRODUCTS

from conftest import rows


def test_enforce_schema_splits_rows(spark):
    # Made-up product rows, some with unreadable or missing values.
    raw = spark.createDataFrame([
        ("1", "Tee", "10000", "Acme", "2024-07-01 00:00:00"),
        ("x", "Tee", "10000", "Acme", "2024-07-01 00:00:00"),
        ("3", None, "abc", "Acme", "2024-07-01 00:00:00"),
        ("4", "Cap", "5000", None, "not a time"),
    ], "goods_id string, name string, regular_price string, brand string, created_at string")
    accepted, rejected = enforce_schema(raw, PRODUCTS, ["goods_id", "name", "regular_price", "brand", "created_at"])
    assert [r["goods_id"] for r in accepted.collect()] == [1]
    assert accepted.schema == PRODUCTS
    got = {r["goods_id"]: r["reasons"] for r in rejected.collect()}
    assert got == {"x": ["bad_goods_id", "missing_goods_id"],
                   "3": ["bad_regular_price", "missing_name", "missing_regular_price"],
                   "4": ["bad_created_at", "missing_brand", "missing_created_at"]}
    assert accepted.count() + rejected.count() == raw.count()


def test_enforce_foreign_key(spark):
    parent = spark.createDataFrame([(1,), (2,), (None,)], "goods_id long")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 2)], "id long, goods_id long")
    ok, orphans = enforce_foreign_key(child, parent, "goods_id")
    assert rows(ok) == [(10, 1), (12, None), (13, 2)]
    assert rows(orphans) == [(11, 3)]
