"""Column functions on hand-made values, including malformed ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import prices as P
from shoplens.functions.dates import load_time, resolve_head_date
from shoplens.functions.keys import goods_id_from_href, product_path_keys, review_id, review_path_keys, snapshot_id
from shoplens.functions.text import clean_review_text, resolve_photo_url, split_words


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_price(spark):
    got = _eval(spark, ["59,000원", "39,000 ~ 45,000원", "59000", "", None, " 1,000 원", "12원원", "abc"],
                P.normalize_price)
    assert got == [59000, 45000, 59000, None, None, None, None, None]


def test_expand_count(spark):
    got = _eval(spark, ["1.2만 회 이상", "32.3천", "350개 이상", "1.2천개", "1,200", "300회", "850회", "x", None, "1.2.3"],
                P.expand_count)
    assert got == [12000, 32300, 350, 1200, 1200, 300, 850, None, None, None]


def test_engagement_values(spark):
    assert _eval(spark, ["1,234", "12a", None], P.parse_likes) == [1234, None, None]
    assert _eval(spark, ["4.85", "10", "4.8", "abc", "4.84"], P.parse_star_rating) == [
        Decimal("4.9"), None, Decimal("4.8"), None, Decimal("4.8")]
    assert _eval(spark, ["후기 2,345개", "후기 12개", "12개", None], P.parse_review_count) == [2345, 12, None, None]


def test_price_band(spark):
    got = _eval(spark, [0, 9999, 10000, 999999, 1000000, 5000000, -1, None], P.price_band, "bigint")
    assert got == [0, 0, 1, 99, 100, 100, None, None]


def test_split_words_keeps_edge_and_empty_words(spark):
    got = _eval(spark, [" a  b ", "", "a\u000bb", "a b　c", "Good good"], split_words)
    assert got == [["", "a", "b", ""], [""], ["a", "b"], ["a b　c"], ["Good", "good"]]


def test_clean_review_text(spark):
    df = spark.createDataFrame([(["핏이 좋아요", "색도 좋아요"],), (["a    b"],), (["  x 　"],),
                                ([],), (["a\t\t\tb"],)], "p array<string>")
    got = [r[0] for r in df.select(clean_review_text(F.col("p"))).collect()]
    assert got == ["핏이 좋아요\n색도 좋아요", "a\nb", "x", "", "a\t\t\tb"]


def test_photo_url(spark):
    got = _eval(spark, [" //img.example.com/r1.jpg ", "https://x/y.jpg", "", "  ", None], resolve_photo_url)
    assert got == ["https://img.example.com/r1.jpg", "https://x/y.jpg", None, None, None]


def test_head_dates(spark):
    df = spark.createDataFrame([(t,) for t in ["3일 전", "100일 전", "5시간 전", "10분 전", "방금 전", "2024.3.5",
                                                "2024.02.30", "1개월 전", "2024.07.01", None, "junk"]], "t string")
    got = [r[0] for r in df.select(resolve_head_date(F.col("t"), F.lit(dt.date(2024, 7, 1)))).collect()]
    d = dt.date
    assert got == [d(2024, 6, 28), d(2024, 3, 23), d(2024, 6, 30), d(2024, 6, 30), d(2024, 6, 30), d(2024, 3, 5),
                   None, None, d(2024, 7, 1), None, None]


def test_load_time(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 1),)], "d date")
    r = df.select(load_time(F.col("d"), "2024-07-01 15:30:00").alias("a"), load_time(F.col("d")).alias("b")).first()
    assert r["a"] == dt.datetime(2024, 7, 2, 0, 30) and r["b"] == dt.datetime(2024, 7, 1)


def test_keys(spark):
    df = spark.createDataFrame([("product_detail/2024-07-03/1100890.html",), ("product_detail/2024-07-03/11 (1).html",),
                                ("product_review/2024-07-03/5/photo/2.html",), ("product_review/2024-07-03/5/video/2.html",)],
                               "p string")
    pk, rk = product_path_keys(F.col("p")), review_path_keys(F.col("p"))
    got = [tuple(r) for r in df.select(pk["crawl_date"], pk["goods_id"], rk["goods_id"], rk["review_type"],
                                        rk["page_num"]).collect()]
    assert got[0][:2] == (dt.date(2024, 7, 3), 1100890) and got[0][2] is None
    assert got[1] == (None, None, None, None, None)
    assert got[2][2:] == (5, "photo", 2)
    assert got[3][2:] == (None, None, None)
    hrefs = ["https://shop.example.com/goods/123", "/goods/45/", "/goods/67?x=1&amp;y=2", "/goods/abc", "/goods/8#top"]
    assert _eval(spark, hrefs, goods_id_from_href) == [123, 45, 67, None, 8]


def test_ids(spark):
    assert _eval(spark, ["좋아요 good"], review_id) == [363842178465340276]
    df = spark.createDataFrame([(1, dt.date(2024, 7, 1)), (1, dt.date(2024, 7, 1)), (1, dt.date(2024, 7, 2))],
                               "g long, d date")
    ids = [r[0] for r in df.select(snapshot_id(F.col("g"), F.col("d"))).collect()]
    assert ids[0] == ids[1] != ids[2]
    assert all(len(i) == 36 and i.count("-") == 4 and i == i.lower() for i in ids)
