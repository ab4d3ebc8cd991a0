"""Page extraction on hand-written pages: compact and indented layouts give the same fields.

The pages below are made up for the test; they follow the shop's markup.
"""

import datetime as dt
import textwrap

import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.functions import html as H
from shoplens.operators.pages import typed_product_fields
from shoplens.operators.extract import PAGES_AT_ONCE, extract_links, extract_products, parse_review_pages
from shoplens.plans import fields

PRODUCT = textwrap.dedent("""\
    <html><head><script>var t = "</p><h3 class='title'>fake</h3>";</script></head><body>
    <a class="crumb">상의</a><a class="crumb">셔츠</a><a class="crumb">ignored</a>
    <h3 class="title"> Kid's Oxford &amp; Tie </h3>
    <div class="detail">
      <img class="hero" src="https://img.example.com/101.jpg">
      <span class="price old">59,000원</span><span class="price">39,000 ~ 45,000원</span>
      <ul class="attrs">
        <li class="attr"><b>브랜드</b><b>품번</b><a>Acme</a><span>AC-1</span></li>
        <li class="attr"><b>조회수(1개월)</b><span>1.2만 회 이상</span></li>
        <li class="attr"><b>누적판매(1년)</b><span>350개 이상</span></li>
        <li class="attr"><b>좋아요</b><span>1,234</span></li>
        <li class="attr"><b>좋아요</b><span>2,000</span></li>
        <li class="attr"><b>구매 후기</b><span>4.85</span><span>후기 2,345개</span></li>
      </ul>
    </div>
    <!-- <div class="rendered"></div> --><p>unclosed<p>again
    <div class="rendered"></div>
    </body></html>""")


def compact(html: str) -> str:
    return "".join(line.strip() for line in html.splitlines())


def test_parser_fields_ignore_layout():
    for page in (PRODUCT, compact(PRODUCT)):
        f = H.product_fields(page)
        assert f["rendered"] is True
        assert f["name"] == "Kid's Oxford & Tie"
        assert f["categories"] == ["상의", "셔츠", "ignored"]
        assert f["regular_price_text"] == "59,000원" and f["sale_price_text"] == "39,000 ~ 45,000원"
        assert f["attributes"]["브랜드"] == ["품번", "Acme", "AC-1"]
        assert f["attributes"]["좋아요"] == ["2,000"]


def test_parser_truncated_and_missing():
    f = H.product_fields(PRODUCT[:300])
    assert f["rendered"] is False and f["attributes"] is None and f["sale_price_text"] is None
    empty = H.product_fields("")
    assert empty["name"] is None and empty["categories"] == []


def test_class_tokens_match_whole():
    html = ('<div class="review-wrap"><div class="review-list review"><p class="date">3일 전</p>'
            '<div class="text-extra">no</div><div class="text">a<br>b</div></div></div>')
    f = H.review_page_fields(html)
    assert f["head_text"] == "3일 전"
    assert len(f["reviews"]) == 1 and f["reviews"][0]["pieces"] == ["a", "b"]


def test_typed_product_fields(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 1), 101, "product_detail/2024-07-01/101.html", PRODUCT,
                                 dt.datetime(2024, 7, 1, 9))],
                               "crawl_date date, goods_id long, path string, html string, fetched_at timestamp_ntz")
    r = typed_product_fields(extract_products(df)).first()
    assert (r["name"], r["category"], r["sub_category"], r["brand"]) == ("Kid's Oxford & Tie", "상의", "셔츠", "Acme")
    assert (r["regular_price"], r["sale_price"], r["views_in_recent_month"], r["sales_in_recent_year"]) == (
        59000, 45000, 12000, 350)
    assert (r["likes"], str(r["star_rating"]), r["reviews"]) == (2000, "4.9", 2345)
    assert r["bad_count"] is False and r["bad_rating"] is False


def test_review_page_rows(spark):
    page = textwrap.dedent("""\
        <div class="review-wrap">
          <div class="review"><p class="date">3일 전</p>
            <div class="text">핏이 좋아요<br>색도 좋아요</div>
            <ul><li class="photo"><img src=" //img.example.com/r1.jpg "></li></ul>
          </div>
          <div class="review"><p class="date">2024.05.02</p><div class="text">it&#39;s    fine</div></div>
          <div class="review"><p class="date">2024.05.01</p></div>
        </div>""")
    none_page = '<div class="review-wrap"></div><p class="review-none">none</p>'
    df = spark.createDataFrame(
        [(dt.date(2024, 7, 1), 101, "photo", 1, "p1", page, dt.datetime(2024, 7, 1)),
         (dt.date(2024, 7, 1), 101, "photo", 2, "p2", none_page, dt.datetime(2024, 7, 1))],
        "crawl_date date, goods_id long, review_type string, page_num int, path string, html string, "
        "fetched_at timestamp_ntz")
    got = [tuple(r) for r in fields.extract_reviews(df).orderBy("position")
           .select("position", "date_text", "content", "photo_url").collect()]
    assert got == [(0, "3일 전", "핏이 좋아요\n색도 좋아요", "https://img.example.com/r1.jpg"),
                   (1, "2024.05.02", "it's\nfine", None), (2, "2024.05.01", "", None)]
    dates = fields.resolve_review_dates(df).orderBy("page_num").select("head_date").collect()
    assert [r[0] for r in dates] == [dt.date(2024, 6, 28), None]


def test_listing_links(spark):
    html = ('<a class="item" href="https://shop.example.com/goods/12">x</a><a class="item" href="/goods/12/">y</a>'
            '<a class="item" href="/goods/34?a=1&amp;b=2">z</a><a class="item">no href</a>'
            '<a class="item" href="/goods/abc">bad</a><a class="other" href="/goods/9">skip</a>')
    df = spark.createDataFrame([(dt.date(2024, 7, 1), "001", 1, html, dt.datetime(2024, 7, 1))],
                               "crawl_date date, category_id string, page_num int, html string, fetched_at timestamp_ntz")
    got = [tuple(r) for r in extract_links(df).orderBy("position").select("position", "href", "goods_id").collect()]
    assert got == [(0, "https://shop.example.com/goods/12", 12), (1, "/goods/12/", 12),
                   (2, "/goods/34?a=1&b=2", 34), (3, "/goods/abc", None)]


def test_extraction_on_real_pages_is_layout_free(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/odd/product_pages.parquet")
    squashed = pages.withColumn("html", F.regexp_replace("html", "\\n\\s*", ""))
    cols = ["path", "fetched_at", "name", "regular_price_text", "sale_price_text", "categories"]
    a = sorted(tuple(map(repr, r)) for r in extract_products(pages).select(*cols).collect())
    b = sorted(tuple(map(repr, r)) for r in extract_products(squashed).select(*cols).collect())
    assert a == b


def test_parser_survives_foreign_markup(data_dir):
    import pyarrow.parquet as pq
    # Web pages from another site: unclosed tags, comments, entities and "</p>" inside scripts.
    pages = pq.read_table(f"{data_dir}/sf0.01/pages.parquet", columns=["html"]).column("html").to_pylist()
    assert pages
    for page in pages:
        f = H.product_fields(page)
        r = H.review_page_fields(page)
        assert f["rendered"] is False and f["attributes"] is None
        assert r["reviews"] == [] and H.listing_fields(page)["hrefs"] == []
    doc = H.parse("<div><p>a<p>b<ul><li>x<li>y</ul><script>var s='</p><li>';</script><!-- <p>c --></div>")
    assert [li.text() for li in doc.find_all("li")] == ["x", "y"]
    assert [p.text() for p in doc.find_all("p")] == ["a", "b"]


def test_a_worker_holds_few_pages_at_once(spark, monkeypatch):
    pages = spark.createDataFrame([], "path string, html string")
    monkeypatch.setattr(type(pages), "mapInArrow", lambda self, run, schema: run)
    batch = pa.RecordBatch.from_pydict({"path": [str(n) for n in range(500)], "html": ["<p>made up</p>"] * 500})
    parts = list(parse_review_pages(pages)(iter([batch])))
    assert max(part.num_rows for part in parts) <= PAGES_AT_ONCE
    assert [path for part in parts for path in part.column(0).to_pylist()] == [str(n) for n in range(500)]
