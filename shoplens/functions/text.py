"""Text columns: Unicode trimming, word splitting, review text and photo address cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that separates words: space, tab, line feed, carriage return,
# form feed and vertical tab.  No-break and ideographic spaces stay inside words.
WORD_SEPARATOR = "[ \\t\\n\\r\\f\\x0B]+"


def unicode_strip(col: Column) -> Column:
    """Remove Unicode whitespace (no-break, ideographic and the like included) at both ends."""
    return F.regexp_replace(col, "(?U)^\\s+|\\s+\\z", "")


def split_words(content: Column) -> Column:
    """Words of a text split at every run of ASCII whitespace.

    A leading or trailing run yields an empty word and an empty text one empty word,
    exactly as a split with no limit does; ``' a  b '`` gives ``['', 'a', 'b', '']``.
    """
    return F.split(content, WORD_SEPARATOR, -1)


def clean_review_text(pieces: Column) -> Column:
    """Stored review text from the text pieces of its markup.

    Pieces are joined by line feeds (so a ``<br>`` becomes one), Unicode whitespace is
    trimmed at both ends, and each run of four or more whitespace characters becomes a
    single line feed; shorter runs are kept.
    """
    joined = F.array_join(pieces, "\n")
    return F.regexp_replace(unicode_strip(joined), "(?U)\\s{4,}", "\n")


def resolve_photo_url(src: Column) -> Column:
    """Absolute photo address: trimmed, ``https:`` added to protocol-relative ones, '' -> NULL."""
    s = unicode_strip(src)
    return (F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(s.startswith("//"), F.concat(F.lit("https:"), s))
            .otherwise(s))
