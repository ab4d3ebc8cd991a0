"""Calendar columns: review head dates relative to the crawl day and load timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shop wall-clock time is UTC+9 without daylight saving.
SHOP_UTC_OFFSET_HOURS = 9
NEVER_SEEN = _dt.date(1990, 1, 1)


def resolve_head_date(text: Column, crawl_date: Column) -> Column:
    """Date of a review head text such as '2024.3.5', '3일 전', '5시간 전', '10분 전' or '방금 전'.

    Absolute dates must be real dates.  'N일 전' is N days before the crawl day; hours,
    minutes and 'just now' count as the day before.  Anything else is NULL.
    """
    ymd = F.regexp_extract(text, "^([0-9]{4})\\.([0-9]{1,2})\\.([0-9]{1,2})$", 0)
    parts = F.split(ymd, "\\.")
    iso = F.concat_ws("-", parts.getItem(0), F.lpad(parts.getItem(1), 2, "0"),
                      F.lpad(parts.getItem(2), 2, "0"))
    days = F.regexp_extract(text, "^([0-9]+)일 전$", 1).try_cast("int")
    return (F.when(text.rlike("^[0-9]{4}\\.[0-9]{1,2}\\.[0-9]{1,2}$"), F.try_to_date(iso, "yyyy-MM-dd"))
            .when(text.rlike("^[0-9]+일 전$"), F.date_sub(crawl_date, days))
            .when(text.rlike("^([0-9]+(시간|분)|방금) 전$"), F.date_sub(crawl_date, 1)))


def shop_wall_clock(instant_utc: str | _dt.datetime) -> Column:
    """A UTC instant as shop wall-clock time (TIMESTAMP_NTZ)."""
    if isinstance(instant_utc, str):
        instant_utc = _dt.datetime.fromisoformat(instant_utc)
    if instant_utc.tzinfo is not None:
        instant_utc = instant_utc.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    local = instant_utc + _dt.timedelta(hours=SHOP_UTC_OFFSET_HOURS)
    return F.lit(local.isoformat(sep=" ")).cast("timestamp_ntz")


def load_time(crawl_date: Column, clock: str | _dt.datetime | None = None) -> Column:
    """Load timestamp: the clock in shop time, or the crawl day's midnight when no clock is given.

    Defaulting to the crawl day makes backfilled days order correctly.
    """
    if clock is None:
        return crawl_date.cast("timestamp_ntz")
    return shop_wall_clock(clock)
