"""Crawl bookkeeping on a made-up crawl of two days."""

import datetime as dt

import pytest

from shoplens.plans import fields
from shoplens.schemas import LISTING_PAGES, PRODUCT_PAGES, REVIEW_PAGES

from conftest import rows

D1, D2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
NEVER = dt.date(1990, 1, 1)


def at(day, hour=1):
    return dt.datetime(day.year, day.month, day.day, hour)


def review_page(head, *texts):
    items = "".join(f'<div class="review"><p class="date">{head}</p><div class="text">{t}</div></div>' for t in texts)
    return f'<div class="review-wrap">{items}</div>' + ("" if texts else '<p class="review-none"></p>')


@pytest.fixture(scope="module")
def pages(spark):
    links = lambda *ids: "".join(f'<a class="item" href="/goods/{n}?from=list">x</a>' for n in ids)
    listings = [(D1, "001", 1, links(1, 2, 2, 3), at(D1)), (D2, "001", 1, links(1), at(D2))]
    product = lambda day, n, html, hour=1: (day, n, f"product_detail/{day}/{n}.html", html, at(day, hour))
    done = '<div class="rendered"></div>'
    # Product 1 is fetched again without rendering, product 2 never renders, product 4 is not linked.
    products = [product(D1, 1, done), product(D1, 1, "<p>", 2), product(D1, 2, "<p>"), product(D1, 3, done), product(D1, 4, done),
                product(D2, 1, done)]
    review = lambda day, n, page, html: (day, n, "style", page, f"product_review/{day}/{n}/style/{page}.html", html, at(day))
    reviews = [review(D1, 1, 1, review_page("2024.06.30", "good", "good coat")), review(D1, 1, 2, review_page("", )),
               review(D1, 4, 1, review_page("2024.06.30", "good")), review(D2, 1, 1, review_page("2024.06.30", "good"))]
    make = spark.createDataFrame
    return make(listings, LISTING_PAGES), make(products, PRODUCT_PAGES), make(reviews, REVIEW_PAGES)


def test_coverage_counts_what_each_day_reached(pages):
    assert rows(fields.crawl_coverage(*pages)) == [(D1, 1, 3, 4, 3, 2, 3, 2), (D2, 1, 1, 1, 1, 1, 1, 1)]


def test_page_requests_cover_listings_products_and_reviews(pages):
    found = fields.build_page_requests(pages[0], pages_per_listing=2, url_templates={"product": "p/{goods_id}"}).collect()
    of = lambda day, kind: sorted(r["url"] for r in found if (r["crawl_date"], r["kind"]) == (day, kind))
    assert [len(of(day, kind)) for day in (D1, D2) for kind in ("listing", "product", "review")] == [21, 3, 18, 21, 1, 6]
    assert of(D1, "product") == ["p/1", "p/2", "p/3"]
    assert "https://shop.example.com/goods/1/reviews/photo?page=2" in of(D2, "review")
