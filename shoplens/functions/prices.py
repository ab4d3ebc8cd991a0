"""Prices, abbreviated counts and engagement values read from product-page texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import unicode_strip

# Labels of the product attribute list, as shown on the shop's pages.
LABEL_BRAND = "브랜드"
LABEL_VIEWS = "조회수(1개월)"
LABEL_SALES = "누적판매(1년)"
LABEL_LIKES = "좋아요"
LABEL_REVIEWS = "구매 후기"

BAND_WIDTH = 10_000
TOP_BAND = 100


def _digits_to_long(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))


def _decimal(number: Column) -> Column:
    """A plain decimal text as a number, cut (not rounded) after ten places, so that later rounding is right."""
    return F.regexp_replace(number, "(\\.[0-9]{10})[0-9]+\\z", "$1").try_cast("decimal(38,10)")


def normalize_price(text: Column) -> Column:
    """Whole won amount of a price text, the upper end of a range.

    Keep what follows the last '~', trim, drop one trailing 원, remove commas; the
    rest must be ASCII digits.  '39,000 ~ 45,000원' gives 45000, '' gives NULL.
    """
    tail = F.substring_index(text, "~", -1)
    s = F.regexp_replace(unicode_strip(tail), "원\\z", "")
    return _digits_to_long(F.replace(s, F.lit(","), F.lit("")))


def expand_count(value: Column) -> Column:
    """Exact integer of an abbreviated count such as '1.2만 회 이상' (12000) or '32.3천' (32300).

    First space-separated word, commas removed, one trailing 개 or 회 dropped, then a
    trailing 만 (x10,000) or 천 (x1,000); the floor of the exact decimal product.
    """
    word = F.substring_index(value, " ", 1)
    s = F.regexp_replace(F.replace(word, F.lit(","), F.lit("")), "[개회]\\z", "")
    mult = (F.when(s.endswith("만"), F.lit(10_000))
            .when(s.endswith("천"), F.lit(1_000))
            .otherwise(F.lit(1)))
    number = F.regexp_replace(s, "[만천]\\z", "")
    amount = F.try_multiply(_decimal(number), mult.cast("decimal(10,0)"))
    return F.when(number.rlike("^[0-9]+(\\.[0-9]+)?\\z"), F.floor(amount).try_cast("bigint"))


def parse_likes(value: Column) -> Column:
    """Likes count: commas removed, then all ASCII digits, else NULL."""
    return _digits_to_long(F.replace(value, F.lit(","), F.lit("")))


def parse_star_rating(value: Column) -> Column:
    """Rating rounded half up to one decimal; NULL if unreadable or not fitting DECIMAL(2,1)."""
    number = _decimal(value)
    rounded = F.round(number, 1).try_cast("decimal(2,1)")
    return F.when(value.rlike("^[0-9]+(\\.[0-9]+)?\\z"), rounded)


def parse_review_count(value: Column) -> Column:
    """Review count from the text '후기 N개' ('후기 2,345개' gives 2345)."""
    n = F.regexp_extract(value, "^후기 ([0-9,]+)개\\z", 1)
    return F.when(value.rlike("^후기 [0-9,]+개\\z"), _digits_to_long(F.replace(n, F.lit(","), F.lit(""))))


def attr_value(attributes: Column, label: str, index: int) -> Column:
    """Value ``index`` (0-based) under ``label`` in an attribute map, NULL when absent."""
    return F.try_element_at(F.try_element_at(attributes, F.lit(label)), F.lit(index + 1))


def has_label(attributes: Column, label: str) -> Column:
    return F.coalesce(F.map_contains_key(attributes, F.lit(label)), F.lit(False))


def price_band(price: Column) -> Column:
    """10,000-won band k of a price: [10,000k, 10,000(k+1)) for k < 100, 100 from 1,000,000.

    A negative or NULL price has no band (NULL).
    """
    return (F.when(price < 0, F.lit(None).cast("int"))
            .when(price >= BAND_WIDTH * TOP_BAND, F.lit(TOP_BAND))
            .otherwise(F.floor(price / F.lit(BAND_WIDTH)).cast("int")))
