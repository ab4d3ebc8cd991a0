"""Listing rank changes and weekly category prices against answers computed from collected rows."""

import datetime as dt
from collections import defaultdict

from shoplens.operators.extract import extract_links
from shoplens.plans import reports
from shoplens.plans.fields import listing_rank_changes
from shoplens.sources.tables import Tables


def test_listing_rank_changes(spark, data_dir):
    pages = Tables(spark, f"{data_dir}/odd").listing_pages
    best = {}
    for r in extract_links(pages).where("goods_id IS NOT NULL").collect():
        key = (r["goods_id"], r["crawl_date"])
        best[key] = min(best.get(key, r["position"]), r["position"])
    by_product = defaultdict(list)
    for (g, d), p in best.items():
        by_product[g].append((d, p))
    want = set()
    for g, days in by_product.items():
        days.sort()
        prev = None
        for d, p in days:
            want.add((g, d, p, prev[0] if prev else None, p - prev[1] if prev else None))
            prev = (d, p)
    assert {tuple(r) for r in listing_rank_changes(pages).collect()} == want


def test_category_price_trend_counts_and_bounds(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    cats = {r["goods_id"]: r["category"] for r in t.products.collect()}
    groups = defaultdict(list)
    for r in reports.dedupe_snapshots(t.snapshots).where("goods_id IS NOT NULL").collect():
        if r["goods_id"] in cats:
            day = r["created_at"].date()
            groups[(cats[r["goods_id"]], day - dt.timedelta(days=day.weekday()))].append((r["goods_id"], r["sale_price"]))
    got = {(r["category"], r["week"]): r for r in reports.category_price_trend(t.products, t.snapshots).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        prices = sorted(p for _, p in rows)
        g = got[key]
        assert (g["snapshots"], g["products"]) == (len(rows), len({x for x, _ in rows}))
        assert (g["min_price"], g["max_price"]) == (prices[0], prices[-1])
        assert prices[0] <= g["median_price"] <= g["p90_price"] <= prices[-1]


def test_review_topics(spark):
    from shoplens.plans.topics import review_topic_clusters, review_topics
    # Made-up reviews in the shop's review vocabulary.
    reviews = spark.createDataFrame([
        (1, 10, "사이즈 딱 맞아요 핏 좋아요"), (2, 10, "배송 빨라요 포장 good"), (3, 11, "색감 예뻐요 good good"),
        (4, 11, "그냥 그래요"), (5, 11, None)], "review_id long, goods_id long, content string")
    products = spark.createDataFrame([(10, "상의"), (11, "바지")], "goods_id long, category string")
    topics = {r["review_id"]: r["topic"] for r in review_topics(reviews).collect()}
    assert topics == {1: "fit", 2: "delivery", 3: "colour", 4: "other"}
    got = {(r["category"], r["topic"]): (r["reviews"], r["share"], r["top_words"])
           for r in review_topic_clusters(reviews, products).collect()}
    assert got[("바지", "colour")] == (1, 0.5, ["good", "예뻐요"])
    assert got[("상의", "fit")][0] == 1 and sum(v[1] for k, v in got.items() if k[0] == "상의") == 1.0


def test_review_bursts_against_brute_force(spark):
    from shoplens.plans.reports import review_bursts
    # Made-up load history of one product: a quiet week, then a burst, plus a NULL product row.
    rows, rid = [], 1
    counts = {dt.date(2024, 7, 1): 1, dt.date(2024, 7, 3): 2, dt.date(2024, 7, 8): 12, dt.date(2024, 7, 9): 3}
    for day, n in counts.items():
        for _ in range(n):
            rows.append((rid, 5, "x", dt.datetime.combine(day, dt.time(0))))
            rid += 1
    rows.append((rid, None, "y", dt.datetime(2024, 7, 8)))
    reviews = spark.createDataFrame(rows, "review_id long, goods_id long, content string, created_at timestamp_ntz")
    got = {r["day"]: (r["new_reviews"], r["recent_average"], r["burst"]) for r in review_bursts(reviews).collect()}
    for day, n in counts.items():
        prev = sum(c for d, c in counts.items() if 1 <= (day - d).days <= 7) / 7.0
        assert got[day] == (n, prev, n >= 10 and n > 3 * prev)
    assert got[dt.date(2024, 7, 8)][2] is True


def test_discount_events_against_brute_force(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    regular = {r["goods_id"]: r["regular_price"] for r in t.products.collect() if (r["regular_price"] or 0) > 0}
    by_product = defaultdict(list)
    for r in reports.dedupe_snapshots(t.snapshots).where("goods_id IS NOT NULL").collect():
        if r["goods_id"] in regular:
            by_product[r["goods_id"]].append((r["created_at"].date(), r["sale_price"]))
    want = set()
    for g, days in by_product.items():
        days.sort()
        run = []
        for day, price in days + [(None, None)]:
            if price is not None and price < regular[g]:
                run.append((day, 1 - price / regular[g]))
                continue
            if run:
                want.add((g, run[0][0], run[-1][0], len(run), round(max(d for _, d in run), 9)))
            run = []
    got = {(r["goods_id"], r["start_day"], r["end_day"], r["days"], round(r["deepest_discount"], 9))
           for r in reports.discount_events(t.products, t.snapshots).collect()}
    assert got == want


def test_assortment_churn_against_brute_force(spark, data_dir):
    from shoplens.plans.fields import assortment_churn
    pages = Tables(spark, f"{data_dir}/odd").listing_pages
    listed = defaultdict(set)
    for r in extract_links(pages).where("goods_id IS NOT NULL").collect():
        listed[(r["category_id"], r["crawl_date"])].add(r["goods_id"])
    days = defaultdict(set)
    for r in pages.select("category_id", "crawl_date").collect():
        days[r["category_id"]].add(r["crawl_date"])
    want = set()
    for cat, ds in days.items():
        prev = None
        for d in sorted(ds):
            now, before = listed.get((cat, d), set()), listed.get((cat, prev), set()) if prev else set()
            want.add((cat, d, prev, len(now), len(now - before), len(before - now) if prev else 0))
            prev = d
    assert {tuple(r) for r in assortment_churn(pages).collect()} == want
