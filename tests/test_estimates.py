"""Estimating and sampling jobs against exact answers computed from collected rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.plans import reports
from shoplens.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, f"{data_dir}/odd")


def _words(content):
    import re
    return re.split(r"[ \t\n\r\f\v]+", content)


def test_price_quantiles_within_rank_bound(t):
    state = reports.latest_product_state(t.products, t.snapshots)
    groups = defaultdict(list)
    for r in state.where("sale_price IS NOT NULL").collect():
        groups[r["category"]].append(r["sale_price"])
    got = {r["category"]: r for r in reports.approx_price_quantiles(state).collect()}
    assert set(got) == set(groups)
    for cat, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[cat]["products"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(r / n - q) for r in ranks) <= 0.01 + 1.0 / n


def test_sample_sizes_and_determinism(t):
    per_product = Counter(r["goods_id"] for r in t.reviews.where("goods_id IS NOT NULL").collect())
    a = reports.sampled_review_audit(t.reviews, k=5, seed=3).collect()
    b = reports.sampled_review_audit(t.reviews, k=5, seed=3).collect()
    c = reports.sampled_review_audit(t.reviews, k=5, seed=4).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) != sorted(map(tuple, c))
    assert len({r["review_id"] for r in a}) == len(a)
    got = Counter(r["goods_id"] for r in a)
    assert got == Counter({g: min(5, n) for g, n in per_product.items()})


def test_model_matches_numpy_least_squares(spark, t):
    state = reports.latest_product_state(t.products, t.snapshots)
    rows = [r for r in state.collect()
            if None not in (r["sales_in_recent_year"], r["views_in_recent_month"], r["likes"], r["star_rating"],
                            r["sale_price"], r["regular_price"]) and r["sale_price"] >= 0 and r["regular_price"] > 0]
    x = np.array([[1.0, math.log1p(r["views_in_recent_month"]), math.log1p(r["likes"]), float(r["star_rating"]),
                   1.0 - r["sale_price"] / r["regular_price"]] for r in rows])
    y = np.array([math.log1p(r["sales_in_recent_year"]) for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r["term"]: r for r in reports.sales_from_engagement_model(spark, state).collect()}
    for term, b in zip(reports.MODEL_TERMS, beta):
        assert got[term]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[term]["r2"] == pytest.approx(r2, rel=1e-6)
        assert got[term]["rows"] == len(rows)
