"""Unusual inputs that once gave wrong or missing rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions import dates, html, keys, prices
from shoplens.operators.graph import connected_components
from shoplens.plans import  topics


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def test_long_chain_of_links_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(edges).where("component = 0").count() == 301


def test_texts_and_numbers(spark):
    day = F.lit(dt.date(2024, 7, 1))
    assert value(spark, dates.resolve_head_date(F.lit("710000일 전"), day)) == dt.date(2024, 7, 1) - dt.timedelta(710_000)
    assert value(spark, prices.expand_count(F.lit("1.99999999999만"))) == 19_999
    assert float(value(spark, prices.parse_star_rating(F.lit("4.4499999999999")))) == 4.4
    assert value(spark, prices.normalize_price(F.lit("39000"))) == 39_000
    assert value(spark, keys.goods_id_from_href(F.lit("/goods/12\n"))) is None
    assert html.parse("<p>love <3 it<!-- x -->!</p>").strings() == ["love <3 it", "!"]
    assert html.listing_fields("<a class=item href>x</a><a class=item>y</a>") == {"hrefs": [""]}


def test_reviews_without_category_keep_their_topics(spark):
    reviews = spark.createDataFrame([(1, 1, "a b"), (2, 2, "c"), (3, None, "d")], "review_id long, goods_id long, content string")
    products = spark.createDataFrame([(1, "top"), (2, None)], "goods_id long, category string")
    found = {r["category"]: (r["reviews"], r["share"]) for r in topics.review_topic_clusters(reviews, products).collect()}
    assert found == {"top": (1, 1.0), None: (2, 1.0)}
