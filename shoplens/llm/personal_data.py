"""Finds personal data by fixed forms, and further identifiers by the words before them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.  These are
the seeds.  The one or two words before a seed are a lexical pattern, such as ``call me:``.  Patterns
and the values that follow them make a graph.  A pattern is trusted when at least ``MIN_SUPPORT``
different known values follow it and they make up at least ``MIN_SHARE`` of all that do.  Every
value after a trusted pattern then counts as known, which may make further patterns trusted, until
nothing changes.  Values with digits after a trusted pattern are reported with kind ``id``.

Spans are positions in code points, end exclusive.  NULL and empty texts have none.  Everything runs
as DataFrame functions; texts are read once, and only spans and their contexts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
MIN_SUPPORT = 3
MIN_SHARE = 0.8

# Possessive repeats and a check of the character before keep every search linear in the text.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Runs of letters and digits that hold a digit, possibly joined by single marks.
IDENTIFIER = r"(?<![0-9A-Za-z])[A-Za-z]*+[0-9][0-9A-Za-z]*+(?:[._/:@-][0-9A-Za-z]++)*+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPANS = "array<struct<start:int,end:int,value:string>>"
#: Characters looked at before a place; where they hold no two whole words, at least ``_CHUNK`` are.
_CONTEXT = 48
#: Characters of a text, and matches, that are taken at once, so that the time stays linear in the text.
_CHUNK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: str, pattern: str) -> Column:
    """All matches in order; their places follow from the lengths of the matches and of the text between.

    Matches are placed within chunks first, as each step of a fold copies what the fold has gathered.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda between, value: F.struct(F.length(between).alias("skip"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + piece["skip"]
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        more = F.when(piece["value"].isNull(), so_far["spans"]).otherwise(F.concat(so_far["spans"], F.array(span)))
        return F.struct(end.alias("at"), more.alias("spans"))

    def in_chunks(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(_CHUNK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, _CHUNK), start, add))

    def moved(chunks: Column) -> Column:
        begins = F.aggregate(chunks, F.array(F.lit(0)), lambda begins, chunk: F.concat(
            begins, F.array(F.element_at(begins, -1) + chunk["at"])))
        return F.flatten(F.zip_with(chunks, F.slice(begins, 1, F.size(chunks)), lambda chunk, by: F.transform(
            chunk["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"),
                                               s["value"].alias("value")))))

    return _with(_with(pieces, in_chunks), moved)


def _passes_luhn(value: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _known_forms(text: str) -> dict[str, Column]:
    """Spans of each kind; a cheap search for a needed character comes first."""
    def where(condition: Column, spans: Column) -> Column:
        return F.when(condition, spans).otherwise(F.array().cast(_SPANS))

    digits = lambda value: F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "email": where(F.contains(text, F.lit("@")), _spans(text, EMAIL)),
        "ip": F.filter(_spans(text, IP), lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(_spans(text, CARD), lambda s: _passes_luhn(s["value"])),
        "phone": F.filter(where(F.contains(text, F.lit("+")), _spans(text, PHONE)),
                          lambda s: digits(s["value"]).between(8, 15)),
    }


def _before(chunks: str, start: Column) -> Column:
    """The last two words before a place, lower-case, with every digit as 0.

    A word of over ``_CHUNK`` characters may be cut at its front.
    """
    number, rest = F.floor(start / _CHUNK).cast("int"), start % _CHUNK
    left = F.concat(F.coalesce(F.get(chunks, number - 1), F.lit("")),
                    F.substring(F.coalesce(F.get(chunks, number), F.lit("")), F.lit(1), rest))
    words = lambda text: F.regexp_extract(text, r"((?:\S+\s+)?\S+)\s*$", 1)
    found = _with(left, lambda left: F.when(F.right(left, F.lit(_CONTEXT)).rlike(r"\s\S+\s+\S+\s*$"),
                                            words(F.right(left, F.lit(_CONTEXT)))).otherwise(words(left)))
    return F.regexp_replace(F.lower(found), "[0-9]", "0")


def _with_context(spans: str | Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["value"].alias("value"), _before("_chunks", s["start"]).alias("pattern")))


def _trusted_patterns(edges: DataFrame) -> DataFrame:
    """Patterns (pattern) of ``edges`` (pattern, value, seed) that known values nearly always follow."""
    known = edges.where("seed").select("value").distinct()
    before = -1
    while True:
        marked = edges.join(checkpointed(known).withColumn("known", F.lit(1)), "value", "left")
        counts = marked.groupBy("pattern").agg(F.count("*").alias("n"), F.count("known").alias("known"))
        trusted = checkpointed(counts.where((F.col("known") >= MIN_SUPPORT) & (F.col("known") >= MIN_SHARE * F.col("n")))
                               .select("pattern"))
        now = trusted.count()
        if now == before:
            return trusted
        before = now
        known = known.unionByName(edges.join(trusted, "pattern").select("value")).distinct()


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "personal") -> DataFrame:
    """``docs`` without ``text`` but with ``output``: spans (kind, start, end) of each row, by kind and start.

    The kinds come in the order of ``KINDS``, then ``id``.
    """
    forms = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    names = {f"_{kind}": spans for kind, spans in _known_forms("_text").items()}
    chunks = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))
    forms = forms.withColumns(names | {"_other": _spans("_text", IDENTIFIER), "_chunks": chunks})
    tagged = [_with_context(f"_{kind}", rank, kind) for rank, kind in enumerate(KINDS)]
    other = F.filter("_other", lambda s: (F.length(s["value"]) >= 6)
                     & (F.length(F.regexp_replace(s["value"], "[^0-9]", "")) >= 4))
    kept = [c for c in docs.columns if c not in (text, output)]
    found = checkpointed(forms.select(*kept, F.concat(*tagged).alias("_seeds"),
                                      _with_context(other, len(KINDS), "id").alias("_others"))
                         .withColumn("_row", F.monotonically_increasing_id()))
    places = found.select("_row", F.explode(F.concat("_seeds", "_others")).alias("s")).select("_row", "s.*")
    seed = F.col("kind") != "id"
    # The furthest end of the seeds that start before a place ends tells if one of them overlaps it.
    so_far = Window.partitionBy("_row").orderBy(F.when(seed, F.col("start")).otherwise(F.col("end") - 1))
    places = (places.withColumn("covered", F.coalesce(F.max(F.when(seed, F.col("end"))).over(so_far), F.lit(0)))
              .where((F.col("pattern") != "") & (seed | (F.col("covered") <= F.col("start")))).drop("covered"))
    places = checkpointed(places)
    edges = checkpointed(places.groupBy("pattern", "value").agg(F.max(F.col("kind") != "id").alias("seed")))
    more = (places.where(F.col("kind") == "id").join(_trusted_patterns(edges), "pattern")
            .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_more")))
    span = lambda s, kind: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    seeds = F.transform("_seeds", lambda s: span(s, s["kind"]))
    learnt = F.transform(F.coalesce("_more", F.array().cast("array<struct<start:int,end:int>>")),
                         lambda s: span(s, F.lit("id")))
    return found.join(more, "_row", "left").select(*kept, F.concat(seeds, learnt).alias(output))
