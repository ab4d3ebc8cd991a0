"""Operators that look at one text at a time, on small made-up rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, licenses, personal_data, toxicity
from shoplens.llm.main_text import extract_main_text, main_text

DOCS = "doc_id long, text string, license string"


def by_id(df, column):
    return {r["doc_id"]: r[column] for r in df.collect()}


def test_licenses(spark):
    docs = spark.createDataFrame([
        (1, "Code\nReleased under the MIT License.\nMIT license", "x"), (2, None, "x"), (3, "", None),
        (4, "Licensed under CC BY-NC 4.0.", "x"), (5, "The mit, a license", "x"),
        (6, "Redistribution and use in source and binary forms, with or without modification,\nare permitted "
            "provided that the following conditions are met", "x")], DOCS)
    found = by_id(licenses.scan_licenses(docs), "license")
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (8, 2, 4, 6)
    assert found[1]["base_labels"] == "mit" and found[1]["score"] == 1
    for empty in (2, 3):
        assert (found[empty]["n_words"], found[empty]["first_word"], found[empty]["labels"]) == (0, None, "")
    assert (found[4]["base_labels"], found[4]["labels"]) == ("", "cc-by-nc")
    assert found[5]["labels"] == ""
    assert found[6]["labels"] == "bsd"


def test_template_filters_lose_no_match():
    random.seed(3)
    vocabulary = [f"w{n}" for n in range(30)]
    templates = [(str(n), " ".join(random.sample(vocabulary, 10))) for n in range(20)]
    index = licenses.TemplateIndex(templates, {w.encode(): random.randrange(50) for w in vocabulary}, 0.7)
    for _ in range(300):
        block = {w.encode() for w in random.sample(vocabulary, random.randrange(1, 25))}
        shares = {label: len({w.encode() for w in notice.split()} & block) / 10 for label, notice in templates}
        assert dict(index.matches(block)) == {label: share for label, share in shares.items() if share >= 0.7}


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""),
    ("<article><h2 id=related-work>Work</h2><section id=search-methods><p>Methods</section><p class='lead share-price'>Price"
     "<div class='share-buttons'>Share</div><ul id=related><li>More</ul><div class='comment-list'>Hi</div></article>",
     "Work Methods Price"),
    ("<article><p title=\"bad>One<p>Two</article>", "One Two"),
    ("<nav><a href=/>Home</a></nav><div class=ad>Buy, buy, buy now and save</div>"
     "<article><h1>Title</h1><p>One &amp; two<br>three <b>bold</b>.<p>Four</article><footer>End, of, it</footer>",
     "Title One & two three bold. Four"),
    ("<div id=sidebar><p>Links, and, more, links, here</p></div><div class=post><p>A long, plain paragraph, with "
     "commas.</p><p>And another one, too.</p><div class=comments><p>First, I say!</p></div></div>",
     "A long, plain paragraph, with commas. And another one, too."),
    ("<main><script>if (a < b) document.write('<p>x</p>')</script><p>Text <i>is", "Text is"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_main_text_replaces_a_column(spark):
    pages = spark.createDataFrame([("<article><p>a  b</p></article>", "old"), (None, "old")], "html string, text string")
    assert sorted(r["text"] for r in extract_main_text(pages).collect()) == ["", "a b"]


def test_benchmark_hits_match_a_plain_search(spark):
    random.seed(5)
    words = ["a", "b", "c", "D", "é"]
    docs = [(n, " ".join(random.choices(words, k=random.randrange(0, 60))), None) for n in range(60)] + [(60, None, None)]
    items = [(n, " ".join(random.choices(words, k=k))) for n, k in enumerate((1, 3, 4, 5, 7, 9))] + [(9, None), (10, "")]
    expected = {}
    for doc_id, text, _ in docs:
        found, hit, of = (text or "").lower().split(), set(), set()
        for item, item_text in items:
            wanted = (item_text or "").lower().split()
            size = min(4, len(wanted))
            for at in range(len(wanted) - size + 1 if size else 0):
                for place in range(len(found) - size + 1):
                    if found[place:place + size] == wanted[at:at + size]:
                        hit.update(range(place, place + size))
                        of.add(str(item))
        expected[doc_id] = (len(found), len(hit), sorted(of))
    docs = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**6, 12):  # in one block and in several
        found = decontaminate.find_benchmark_hits(docs, benchmark, width=4, max_block_bytes=block)
        assert found.columns == [*docs.columns, "benchmark"]
        assert {k: (v["n_words"], v["n_hit"], v["items"]) for k, v in by_id(found, "benchmark").items()} == expected


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    texts = ["mail a.b@c.de_x@y.zz now", "ip 1.2.3.4.5.6.7.8 or 300.1.1.1", "card 4111 1111 1111 1111 and 4111111111111112",
             "call +1 (555) 010-9999.", None, "", "x" * 50_000 + "@"]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], DOCS)
    found = by_id(personal_data.find_personal_data(docs), "personal")
    spans = {n: [(s["kind"], texts[n][s["start"]:s["end"]]) for s in v] for n, v in found.items()}
    assert spans == {0: [("email", "a.b@c.de"), ("email", "_x@y.zz")], 1: [("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
                     2: [("card", "4111 1111 1111 1111")], 3: [("phone", "+1 (555) 010-9999")], 4: [], 5: [], 6: []}


def test_personal_data_in_a_long_text(spark):
    # Addresses and numbers made up for the test.
    random.seed(2)
    pieces = [random.choice(["a{}@b.org", "10.0.{}.7", "+1 555 010 {}", "é plain words", "code 2024-{}", "\U0001f600"]).format(
        random.randrange(100, 256)) for _ in range(3000)]
    text = ", ".join(pieces)
    expected = {kind: [m.span() for m in re.finditer(pattern, text)] for kind, pattern in
                (("email", r"a\d+@b\.org"), ("ip", r"10\.0\.\d+\.7"), ("phone", r"\+1 555 010 \d+"))}
    docs = spark.createDataFrame([(1, text, "x")], DOCS)
    found = by_id(personal_data.find_personal_data(docs), "personal")[1]
    for kind, spans in expected.items():
        assert [(s["start"], s["end"]) for s in found if s["kind"] == kind] == spans
    learnt = [(s["start"], s["end"]) for s in found if s["kind"] == "id"]
    seeds = {at for spans in expected.values() for start, end in spans for at in range(start, end)}
    assert not any(at in seeds for start, end in learnt for at in range(start, end))


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    # Numbers made up for the test.
    texts = [f"please reach me: +1 555 010 {n}000 today" for n in range(1, 8)] + ["please reach me: 0170-555123 today", "in 2024-555123 units"]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], DOCS)
    found = by_id(personal_data.find_personal_data(docs), "personal")
    assert [(s["kind"], texts[7][s["start"]:s["end"]]) for s in found[7]] == [("id", "0170-555123")]
    assert found[8] == []


def test_stems_hold_whole_characters():
    assert toxicity._stem("абвгдежз".encode()) == "абвгд".encode() and toxicity._stem(b"abcdefg") == b"abcde"


def test_toxicity_on_held_out_texts(spark):
    random.seed(1)
    plain = [f"plain{n}" for n in range(300)]
    rows = [(n, " ".join(random.choices(plain, k=60) + (["vilest"] * 3 if n % 4 == 0 else [])), n % 4 == 0) for n in range(240)]
    docs = spark.createDataFrame([(n, t, None) for n, t, _ in rows] + [(240, None, None), (241, "", None)], DOCS)
    labels = spark.createDataFrame([(n, int(bad)) for n, _, bad in rows if n < 160] + [(1000, 1), (3, None)], "doc_id long, toxic int")
    clashing = docs.withColumn("label", F.lit("x"))
    scores = by_id(toxicity.score_toxicity(docs, toxicity.fit_toxicity(clashing, labels)), "toxicity")
    assert all((scores[n]["score"] >= toxicity.THRESHOLD) == bad for n, _, bad in rows if n >= 160)
    assert scores[240]["score"] == scores[241]["score"] < 0.5
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {v["score"] for v in by_id(toxicity.score_toxicity(docs, nothing), "toxicity").values()} == {0.0}


def test_common_words_are_not_telling_however_many_texts_there_are(spark):
    # Made up for the test: toxic texts say "surely" somewhat more often, and only they say "numbskull".
    texts = [(n, n % 2, f"text{n} " + ("surely " if n // 2 % 10 < 5 + 2 * (n % 2) else "") + ("numbskull" if n % 2 else ""))
             for n in range(4000)]
    docs = spark.createDataFrame([(n, text) for n, _, text in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(n, bad) for n, bad, _ in texts], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert model.toxic == [b"numbs"] and model.ordinary == []
