"""Reading word sequences from UTF-8 bytes inside Arrow batches."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of digits, lower-case ASCII letters and every byte of a character above ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def utf8(column: str | Column) -> Column:
    """The text as bytes, NULL read as empty; Python then needs no decoding."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column, F.lit("")).cast("binary")


def words(text: bytes) -> list[bytes]:
    """Words of ``text`` after lower-casing A-Z (``bytes.lower`` changes no other character)."""
    return WORD.findall(text.lower())
