"""Arrow passes that read fetched HTML pages into raw fields.

Each pass parses a page exactly once inside an Arrow batch on the executors and
copies every other input column through unchanged; all typing and cleanup after
it (prices, counts, dates, text) is done with built-in Spark expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import html as html_fields
from shoplens.functions.keys import goods_id_from_href
from shoplens.functions.text import clean_review_text, resolve_photo_url

# Ship the parser with the task instead of requiring the package on every executor.
cloudpickle.register_pickle_by_value(html_fields)

PRODUCT_FIELDS = T.StructType([
    T.StructField("rendered", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("main_thumbnail_url", T.StringType()),
    T.StructField("regular_price_text", T.StringType()),
    T.StructField("sale_price_text", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("attributes", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])

REVIEW_ITEM = T.StructType([
    T.StructField("date_text", T.StringType()),
    T.StructField("has_text", T.BooleanType()),
    T.StructField("pieces", T.ArrayType(T.StringType())),
    T.StructField("photo_src", T.StringType()),
])

REVIEW_PAGE_FIELDS = T.StructType([
    T.StructField("head_text", T.StringType()),
    T.StructField("empty", T.BooleanType()),
    T.StructField("reviews", T.ArrayType(REVIEW_ITEM)),
])

LINK_FIELDS = T.StructType([
    T.StructField("hrefs", T.ArrayType(T.StringType())),
])

MATCH_FIELDS = T.StructType([
    T.StructField("matches", T.ArrayType(T.IntegerType())),
])

#: Pages whose text and fields a Python worker holds at once; an Arrow batch may have thousands.
PAGES_AT_ONCE = 64


def _arrow_type(dt: T.DataType):
    import pyarrow as pa
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(_arrow_type(dt.keyType), _arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"unsupported type {dt}")


def _parse_pass(pages: DataFrame, parse, fields: T.StructType, html_col: str = "html") -> DataFrame:
    """Run ``parse(html) -> dict`` over every row; output = input columns without html + fields."""
    keep = [c for c in pages.columns if c != html_col]
    out_schema = T.StructType([pages.schema[c] for c in keep] + list(fields.fields))
    names = [f.name for f in fields.fields]
    types = [_arrow_type(f.dataType) for f in fields.fields]
    map_fields = {f.name for f in fields.fields if isinstance(f.dataType, T.MapType)}

    def run(batches):
        import pyarrow as pa
        parts = (batch.slice(at, PAGES_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, PAGES_AT_ONCE))
        for batch in parts:
            htmls = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            parsed = [parse(h) for h in htmls]
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            for name, typ in zip(names, types):
                values = [p[name] for p in parsed]
                if name in map_fields:
                    values = [None if v is None else list(v.items()) for v in values]
                arrays.append(pa.array(values, type=typ))
            yield pa.RecordBatch.from_arrays(arrays, names=keep + names)

    return pages.mapInArrow(run, out_schema)


def _with_selectors(fields, kind: str, selectors: dict[str, str] | None):
    """The fields function ``fields``, reading from ``selectors`` where they differ from the usual ones."""
    return partial(fields, at=html_fields.parse_selectors(html_fields.SELECTORS[kind] | (selectors or {})))


def extract_products(pages: DataFrame, selectors: dict[str, str] | None = None) -> DataFrame:
    """Product pages -> one row per page with rendered flag, name, image, price texts,
    breadcrumbs and attribute map; repeats and unrendered pages are kept.

    ``selectors`` names other places for some fields, as in ``{"name": "h1.product-name"}``.
    """
    return _parse_pass(pages, _with_selectors(html_fields.product_fields, "product", selectors), PRODUCT_FIELDS)


def parse_review_pages(pages: DataFrame, selectors: dict[str, str] | None = None) -> DataFrame:
    """Review pages -> one row per page with head date text, no-reviews marker and review items."""
    return _parse_pass(pages, _with_selectors(html_fields.review_page_fields, "review", selectors), REVIEW_PAGE_FIELDS)


def count_selector_matches(pages: DataFrame, selectors: list[str]) -> DataFrame:
    """Pages -> one row per page with ``matches``: the elements that each of ``selectors`` matches."""
    parsed = [html_fields.parse_selector(s) for s in selectors]
    return _parse_pass(pages, partial(html_fields.count_matches, selectors=parsed), MATCH_FIELDS)


def explode_reviews(parsed_pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per review of parsed review pages, with position, date text, text and photo."""
    item = F.col("item")
    return (parsed_pages
            .select(*keep, F.posexplode("reviews").alias("position", "item"))
            .select(*keep, F.col("position").cast("int").alias("position"),
                    item["date_text"].alias("date_text"),
                    clean_review_text(item["pieces"]).alias("content"),
                    resolve_photo_url(item["photo_src"]).alias("photo_url")))


def extract_links(listing_pages: DataFrame, selectors: dict[str, str] | None = None) -> DataFrame:
    """Listing pages -> one row per product link in page order, with the product id it names."""
    parsed = _parse_pass(listing_pages, _with_selectors(html_fields.listing_fields, "listing", selectors), LINK_FIELDS)
    keep = [c for c in listing_pages.columns if c not in ("html", "fetched_at")]
    return (parsed
            .select(*keep, F.posexplode("hrefs").alias("position", "href"))
            .select(*keep, F.col("position").cast("int").alias("position"), "href",
                    goods_id_from_href(F.col("href")).alias("goods_id")))
