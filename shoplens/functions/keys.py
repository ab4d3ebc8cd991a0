"""Keys recovered from paths and links, and ids derived from content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_PATH = "^product_detail/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)\\.html\\z"
REVIEW_PATH = "^product_review/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)/(style|photo|goods)/([0-9]+)\\.html\\z"


def product_path_keys(path: Column) -> dict[str, Column]:
    """crawl_date and goods_id of ``product_detail/{date}/{id}.html``; all NULL for other forms."""
    date = F.try_to_date(F.regexp_extract(path, PRODUCT_PATH, 1), "yyyy-MM-dd")
    gid = F.regexp_extract(path, PRODUCT_PATH, 2).try_cast("bigint")
    ok = path.rlike(PRODUCT_PATH) & date.isNotNull() & gid.isNotNull()
    return {"crawl_date": F.when(ok, date), "goods_id": F.when(ok, gid)}


def review_path_keys(path: Column) -> dict[str, Column]:
    """crawl_date, goods_id, review_type, page_num of ``product_review/{date}/{id}/{type}/{page}.html``."""
    date = F.try_to_date(F.regexp_extract(path, REVIEW_PATH, 1), "yyyy-MM-dd")
    gid = F.regexp_extract(path, REVIEW_PATH, 2).try_cast("bigint")
    rtype = F.regexp_extract(path, REVIEW_PATH, 3)
    page = F.regexp_extract(path, REVIEW_PATH, 4).try_cast("int")
    ok = path.rlike(REVIEW_PATH) & date.isNotNull() & gid.isNotNull() & page.isNotNull()
    return {"crawl_date": F.when(ok, date), "goods_id": F.when(ok, gid),
            "review_type": F.when(ok, rtype), "page_num": F.when(ok, page)}


def goods_id_from_href(href: Column) -> Column:
    """Product id named by a link: last path segment after dropping query, fragment and one '/'."""
    bare = F.regexp_replace(F.regexp_replace(href, "(?s)[?#].*\\z", ""), "/\\z", "")
    last = F.substring_index(bare, "/", -1)
    return F.when(last.rlike("^[0-9]+\\z"), last.try_cast("bigint"))


def review_id(content: Column) -> Column:
    """60-bit id of a review text: the first 15 hex digits of its UTF-8 MD5, as an integer."""
    return F.conv(F.substring(F.md5(content), 1, 15), 16, 10).cast("bigint")


def snapshot_id(goods_id: Column, crawl_date: Column) -> Column:
    """Stable UUID-formatted id of one (product, crawl day), the same in every run."""
    h = F.md5(F.concat_ws(":", goods_id.cast("string"), crawl_date.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
