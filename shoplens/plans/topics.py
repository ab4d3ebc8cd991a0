"""Review topics per category: what reviews talk about (fit, delivery, quality, colour).

Each review is assigned the topic whose seed words it uses most; reviews using
none are 'other'.  The seeds are the shop's common review words for each topic.
Counting runs as map-side combined aggregates, so the best seller's huge review
set spreads over the shuffle like any other product's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import split_words
from shoplens.operators.dedupe import top_k_per_group
from shoplens.sources.tables import Tables

# Seed words per topic, as they appear in Korean and English review texts.
TOPIC_SEEDS = {
    "fit": ["사이즈", "핏", "정사이즈", "작아요", "커요", "길어요", "짧아요", "기장", "넉넉해요", "맞아요", "fit", "size"],
    "delivery": ["배송", "빨라요", "포장", "받았어요", "왔어요", "도착", "delivery", "shipping"],
    "quality": ["재질", "보풀", "튼튼", "부드러워요", "얇아요", "두꺼워요", "마감", "세탁", "냄새", "quality"],
    "colour": ["색감", "색", "색상", "컬러", "실물이", "color", "colour"],
}
TOPICS = list(TOPIC_SEEDS)


def _member_of(seeds: list[str]):
    return lambda w: w.isin(seeds)


def review_topics(reviews: DataFrame) -> DataFrame:
    """(review_id, goods_id, topic, content) with the topic whose seed words occur most (first topic on ties)."""
    words = split_words(F.lower(F.col("content")))
    hits = [F.size(F.filter(words, _member_of(seeds))).alias(t) for t, seeds in TOPIC_SEEDS.items()]
    scored = reviews.where(F.col("content").isNotNull()).select("review_id", "goods_id", "content", *hits)
    best = F.greatest(*[F.col(t) for t in TOPICS])
    topic = F.lit("other")
    for t in reversed(TOPICS):
        topic = F.when((F.col(t) == best) & (best > 0), F.lit(t)).otherwise(topic)
    return scored.select("review_id", "goods_id", topic.alias("topic"), "content")


def review_topic_clusters(reviews: DataFrame, products: DataFrame, top_words: int = 5) -> DataFrame:
    """Per category and topic: reviews assigned, their share of the category's reviews, and the
    most frequent words of those reviews beyond the seed words (ties by word)."""
    assigned = (review_topics(reviews).join(products.select("goods_id", "category"), "goods_id", "left"))
    counts = assigned.groupBy("category", "topic").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.groupBy("category").agg(F.sum("reviews").alias("_total"))
    seeds = [w for ws in TOPIC_SEEDS.values() for w in ws]
    words = (assigned.select("category", "topic", F.explode(split_words(F.lower(F.col("content")))).alias("word"))
             .where((F.col("word") != "") & ~F.col("word").isin(seeds))
             .groupBy("category", "topic", "word").agg(F.count(F.lit(1)).alias("n")))
    top = top_k_per_group(words, ["category", "topic"], [F.col("n").desc(), F.col("word").asc()], top_words,
                          salt_by=["word"])
    listed = (top.groupBy("category", "topic")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("_w"))
              .select("category", "topic", F.col("_w.word").alias("top_words")))
    # Reviews of products without a category form a group of their own.
    totals = totals.withColumnRenamed("category", "_category")
    listed = listed.withColumnsRenamed({"category": "_of", "topic": "_topic"})
    return (counts.join(totals, counts["category"].eqNullSafe(totals["_category"]))
            .join(listed, counts["category"].eqNullSafe(listed["_of"]) & (counts["topic"] == listed["_topic"]), "left")
            .select("category", "topic", "reviews", (F.col("reviews") / F.col("_total")).alias("share"),
                    "top_words"))


def run_review_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return review_topic_clusters(t.reviews, t.products)
