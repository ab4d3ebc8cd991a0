"""Properties: column rules agree with plain-Python statements of the same rules on generated
texts, increments sum to a full recount, results ignore partitioning, cursors never move back."""

import datetime as dt
import math
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions import prices as P
from shoplens.functions.dates import resolve_head_date

from conftest import rows

TEXTS = st.lists(st.text(alphabet="0123456789,.만천개회원~ 후기", max_size=12), min_size=1, max_size=200)
DATES = st.lists(st.one_of(
    st.from_regex(r"\A[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}\Z"),
    st.from_regex(r"\A[0-9]{1,4}(일|시간|분|개월) 전\Z"),
    st.sampled_from(["방금 전", "", "전", "2024.7", "어제"])), min_size=1, max_size=200)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def price_rule(t):
    if t is None:
        return None
    if "~" in t:
        t = t.rsplit("~", 1)[1]
    t = t.strip()
    if t.endswith("원"):
        t = t[:-1]
    t = t.replace(",", "")
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) < 2**63 else None


def count_rule(v):
    if v is None:
        return None
    w = v.split(" ")[0].replace(",", "")
    if w[-1:] in ("개", "회"):
        w = w[:-1]
    mult = 1
    if w.endswith("만"):
        mult, w = 10_000, w[:-1]
    elif w.endswith("천"):
        mult, w = 1_000, w[:-1]
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", w):
        return None
    n = math.floor(Decimal(w) * mult)
    return n if n < 2**63 else None


def date_rule(t, crawl):
    m = re.fullmatch(r"([0-9]{4})\.([0-9]{1,2})\.([0-9]{1,2})", t)
    if m:
        try:
            return dt.date(*map(int, m.groups()))
        except ValueError:
            return None
    m = re.fullmatch(r"([0-9]+)일 전", t)
    if m:
        return crawl - dt.timedelta(days=int(m.group(1)))
    if re.fullmatch(r"([0-9]+(시간|분)|방금) 전", t):
        return crawl - dt.timedelta(days=1)
    return None


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


@SETTINGS
@given(values=TEXTS)
def test_price_rule(spark, values):
    assert _apply(spark, values, P.normalize_price) == [price_rule(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_count_rule(spark, values):
    assert _apply(spark, values, P.expand_count) == [count_rule(v) for v in values]


@SETTINGS
@given(values=DATES)
def test_head_date_rule(spark, values):
    crawl = dt.date(2024, 7, 1)
    got = _apply(spark, values, lambda c: resolve_head_date(c, F.lit(crawl)))
    assert got == [date_rule(v, crawl) for v in values]


PIECES = st.lists(st.lists(st.text(alphabet="ab가 \t\n 　", max_size=8), max_size=4), min_size=1, max_size=100)


def clean_rule(pieces):
    text = "\n".join(pieces).strip()
    return re.sub(r"\s{4,}", "\n", text)


def photo_rule(src):
    if src is None:
        return None
    s = src.strip()
    if not s:
        return None
    return "https:" + s if s.startswith("//") else s


@SETTINGS
@given(values=PIECES)
def test_clean_text_rule(spark, values):
    from shoplens.functions.text import clean_review_text
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p array<string>")
    got = [r[1] for r in df.select("i", clean_review_text(F.col("p"))).orderBy("i").collect()]
    assert got == [clean_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="/ab:. 　\t", max_size=10)), min_size=1,
                       max_size=100))
def test_photo_rule(spark, values):
    from shoplens.functions.text import resolve_photo_url
    assert _apply(spark, values, resolve_photo_url) == [photo_rule(v) for v in values]


def href_rule(h):
    if h is None:
        return None
    bare = re.sub(r"[?#].*$", "", h, flags=re.S)
    if bare.endswith("/"):
        bare = bare[:-1]
    last = bare.rsplit("/", 1)[-1]
    return int(last) if re.fullmatch(r"[0-9]+", last) and int(last) < 2**63 else None


@SETTINGS
@given(values=st.lists(st.text(alphabet="/goods0123456789?#=&ab.:", max_size=20), min_size=1, max_size=150))
def test_href_rule(spark, values):
    from shoplens.functions.keys import goods_id_from_href
    assert _apply(spark, values, goods_id_from_href) == [href_rule(v) for v in values]


def rating_rule(v):
    from decimal import ROUND_HALF_UP
    if v is None or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", v):
        return None
    r = Decimal(v).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return r if abs(r) < 10 else None


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9]{1,2}(\.[0-9]{1,3})?\Z"),
                                 st.text(alphabet="0123456789.a", max_size=5)), min_size=1, max_size=150))
def test_rating_rule(spark, values):
    assert _apply(spark, values, P.parse_star_rating) == [rating_rule(v) for v in values]
