"""Extraction round trip: product records rendered as HTML (compact or indented) come back as
the same typed values.  Expected values come from the generated records, never from the HTML."""

import datetime as dt
import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators.extract import extract_products
from shoplens.operators.pages import typed_product_fields

WORD = st.text(alphabet="abcXYZ가나다&'<>\"; -", min_size=1, max_size=12).map(str.strip).filter(bool)


def grouped(n: int) -> str:
    return f"{n:,}"


@st.composite
def record(draw):
    views = draw(st.integers(0, 10**7))
    style = draw(st.sampled_from(["plain", "times", "thousand", "tenthousand"]))
    if style == "plain":
        views_text, views_val = grouped(views), views
    elif style == "times":
        views_text, views_val = f"{views}회", views
    elif style == "thousand":
        whole, tenth = divmod(views % 100000, 10)
        views_text, views_val = f"{whole}.{tenth}천", whole * 1000 + tenth * 100
    else:
        whole, tenth = divmod(views % 100000, 10)
        views_text, views_val = f"{whole}.{tenth}만 회 이상", whole * 10000 + tenth * 1000
    regular = draw(st.integers(0, 5 * 10**6))
    low, high = sorted(draw(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6))))
    rating = draw(st.integers(0, 50))
    return {
        "name": draw(WORD), "brand": draw(WORD), "categories": draw(st.lists(WORD, max_size=3)),
        "regular": regular, "sale_text": draw(st.sampled_from([f"{grouped(high)}원", f"{grouped(low)} ~ {grouped(high)}원"])),
        "sale": high, "views_text": views_text, "views": views_val, "sales": draw(st.integers(0, 10**5)),
        "likes": draw(st.integers(0, 10**6)), "rating": rating, "reviews": draw(st.integers(0, 10**5)),
        "indent": draw(st.booleans()),
    }


def render(r) -> str:
    e = html.escape
    attrs = [f'<li class="attr"><b>브랜드</b><b>품번</b><a>{e(r["brand"])}</a><span>X-1</span></li>',
             f'<li class="attr"><b>조회수(1개월)</b><span>{r["views_text"]}</span></li>',
             f'<li class="attr"><b>누적판매(1년)</b><span>{r["sales"]}개 이상</span></li>',
             f'<li class="attr"><b>좋아요</b><span>{grouped(r["likes"])}</span></li>',
             f'<li class="attr"><b>구매 후기</b><span>{r["rating"] / 10:.1f}</span>'
             f'<span>후기 {grouped(r["reviews"])}개</span></li>']
    parts = [*(f'<a class="crumb">{e(c)}</a>' for c in r["categories"]),
             f'<h3 class="title"> {e(r["name"])} </h3>', '<div class="detail">', '<img class="hero" src="/i.jpg">',
             f'<span class="price">{grouped(r["regular"])}원</span><span class="price">{r["sale_text"]}</span>',
             '<ul class="attrs">', *attrs, '</ul>', '</div>', '<div class="rendered"></div>']
    return ("\n    " if r["indent"] else "").join(parts)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(records=st.lists(record(), min_size=1, max_size=60))
def test_rendered_records_extract_to_their_values(spark, records):
    data = [(dt.date(2024, 7, 1), i, f"product_detail/2024-07-01/{i}.html", render(r), dt.datetime(2024, 7, 1))
            for i, r in enumerate(records)]
    df = spark.createDataFrame(data, "crawl_date date, goods_id long, path string, html string, "
                                     "fetched_at timestamp_ntz")
    got = {r["goods_id"]: r for r in typed_product_fields(extract_products(df)).collect()}
    for i, r in enumerate(records):
        g = got[i]
        cats = r["categories"]
        assert (g["name"], g["brand"]) == (r["name"], r["brand"])
        assert (g["category"], g["sub_category"]) == (cats[0] if cats else None, cats[1] if len(cats) > 1 else None)
        assert (g["regular_price"], g["sale_price"]) == (r["regular"], r["sale"])
        assert (g["views_in_recent_month"], g["sales_in_recent_year"], g["likes"]) == (r["views"], r["sales"], r["likes"])
        assert (int(g["star_rating"] * 10), g["reviews"]) == (r["rating"], r["reviews"])
        assert g["rendered"] and not g["bad_count"] and not g["bad_rating"]
