"""Page files, selector profiles, audits and migrations of the stored tables."""

import datetime as dt
import re
from collections import Counter

import pytest

from shoplens.functions import html as H
from shoplens.operators.extract import extract_products
from shoplens.plans import fields, reports, warehouse_care
from shoplens.session import fresh_dir
from shoplens.sources.tables import Tables

from conftest import rows


def test_selectors_count_elements_and_steer_extraction(spark):
    # Made-up pages of a redesigned shop.
    page = ('<H1 CLASS="new title big">Coat</H1><!-- <h3 class="title">no</h3> --><script>"<h3 class=title>"</script>'
            '<h3 class="subtitle"></h3><p class="Title x"></p><h3 class="title')
    day = dt.date(2024, 7, 1)
    row = (day, 1, "a.html", page, dt.datetime(2024, 7, 1))
    pages = spark.createDataFrame([row, row, (*row[:3], "", row[4])],
                                  "crawl_date date, goods_id long, path string, html string, fetched_at timestamp_ntz")
    profile = {"product": {"name": "h1.title.new", "rendered": "*.title", "old": "h3.title", "attributes": "ul.attrs"}}
    found = fields.selector_match_rates({"product": pages}, profile)
    assert rows(found) == rows(spark.createDataFrame(
        [(day, "product", "h1.title.new", 2, 1, 1), (day, "product", "*.title", 2, 1, 1), (day, "product", "h3.title", 2, 0, 0)],
        found.schema))
    assert {r["name"] for r in extract_products(pages, {"name": "h1.title"}).collect()} == {"Coat", None}
    with pytest.raises(ValueError):
        H.parse_selector("div")


def test_migration_keeps_the_earliest_of_equal_texts_and_repeats_without_effect(spark, data_dir):
    old = Tables(spark, f"{data_dir}/odd")
    new = warehouse_care.migrate_warehouse(old, fresh_dir(spark, "test-migrated"))
    again = warehouse_care.migrate_warehouse(new, fresh_dir(spark, "test-migrated"))
    for name in ("reviews", "products", "snapshots"):
        assert rows(getattr(new, name)) == rows(getattr(again, name)) != rows(getattr(old, name))
    first = {}
    for r in sorted(old.reviews.collect(), key=lambda r: (r["created_at"], r["review_id"])):
        first.setdefault(r["content"], r)
    found = {r["content"]: r for r in new.reviews.collect()}
    photo = lambda url: None if url in (None, "NULL") else re.sub("^(https:)+", "https:", url)
    assert found.keys() == first.keys()
    assert all(found[t][c] == r[c] for t, r in first.items() for c in ("goods_id", "likes", "created_at"))
    assert all(found[t]["main_thumbnail_url"] == photo(r["main_thumbnail_url"]) for t, r in first.items())


def test_stems(spark):
    texts = ["사이즈 사이즈가 사이즈는, 색", "사이즈 옷 색감이 색감도 색이", None, "Good 사이즈", "옷"]
    reviews = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "goods_id long, content string")
    words = Counter(w for text in texts for w in re.findall("[가-힣]+", text or ""))
    f = Counter()
    for word, n in words.items():
        f.update({word[:k]: n for k in range(1, len(word) + 1)})
    expected = {}
    for word, n in words.items():
        scores = {k: (f[word[:k]] / f[word[0]]) ** (1 / (k - 1)) for k in range(2, len(word) + 1)}
        best = max((k for k, s in scores.items() if s >= max(scores.values()) - 1e-9), default=1)
        expected[word] = (n, word[:best], round(scores[best], 9) if scores else None)
    stems = reports.stem_review_words(reviews)
    found = {r["word"]: (r["count"], r["stem"], r["cohesion"] and round(r["cohesion"], 9)) for r in stems.collect()}
    assert found == expected and found["사이즈가"][1] == "사이즈"
    assert sum(r["count"] for r in reports.stem_counts(reviews, stems).collect()) == sum(words.values())
