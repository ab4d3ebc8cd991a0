"""Ranked search, the audit of filter orders and chat formatting, against plain versions on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shoplens.llm import chat, filter_audit, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, k):
    counts = {n: Counter(terms_of(text)) for n, text in docs}
    size = {n: sum(c.values()) for n, c in counts.items()}
    total, words = sum(s > 0 for s in size.values()), sum(size.values())
    held = Counter(term for c in counts.values() for term in c)
    out = set()
    for item, text in items:
        scores = []
        for n, c in counts.items():
            m = 50 + (50 * size[n] * total // words if words else 0)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) *
                        (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if c[t])
            if score > 0:
                scores.append((-score, n))
        out |= {(item, rank, n, -score) for rank, (score, n) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [search.BLOCK_TERMS, 300])
def test_documents_are_ranked_as_by_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    random.seed(5)
    words = [f"Wé{n}" for n in range(300)]
    text = lambda n: " ".join(random.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(n, text(random.choice([1, 5, 40, 300]))) for n in range(700)]
    docs += [(700 + n, docs[3][1]) for n in range(20)] + [(900, None), (901, ""), (902, "-- !"), (903, "x" * 50_000)]
    items = [(n, text(random.randrange(1, 40))) for n in range(70)] + [(100, None), (101, ""), (102, "unknown"), (103, docs[3][1])]
    found = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert {tuple(r) for r in found.collect()} == ranked(docs, items, 7)


def test_search_without_items_or_documents(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{key} long, text string") for key in ("doc_id", "item_id"))
    assert search.rank_documents(docs, items.limit(0)).count() == 0
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


def failures(docs):
    first = {}
    for n, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", n)
    for n, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
                 "E": first[text] < n}
        yield n, lang or "", {name for name, failed in fails.items() if failed}


def test_filter_orders_are_counted_as_by_filtering_each_document(spark):
    random.seed(3)
    pool = ["word", "Word", "LOUD", "a", "b|c", "é", *[f"w{n}" for n in range(200)]]
    docs = [(n, " ".join(random.choices(pool, k=random.choice([3, 120, 400]))), random.choice(["en", "de", None]))
            for n in range(150)]
    docs += [(200 + n, random.choice(docs)[1], "en") for n in range(40)] + [(300, None, "fr"), (301, "", None), (301, "", None)]
    labels = [(n, random.choice([0, 1, None]), random.choice([0, 1])) for n in range(0, 310, 2)]
    good, toxic = ({r[0] for r in labels if r[column] == 1} for column in (1, 2))
    expected = Counter()
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = {}
    for n, part, fails in failures(docs):
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = rows.setdefault((part, "".join(order), step), Counter())
                removed = name in fails and not gone
                row.update(removed=removed, redundant=name in fails and gone, unique_fails=fails == {name},
                           good_lost=removed and n in good, toxic_lost=removed and n in toxic)
                gone = gone or name in fails
                row.update(kept=not gone)
                expected[part, name] += removed
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    filters = filter_audit.text_filters("text")
    sets = filter_audit.failed_sets(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filters)
    found = filter_audit.audit_orders(sets, "ABCDE").collect()
    assert len(found) == len(rows) == 600 * len({r[0] for r in rows})
    for r in found:
        row = rows[r["part"], r["filter_order"], r["step"]]
        row["shapley"] = expected[r["part"], r["filter_order"][r["step"] - 1]]
        assert [r[name] for name in names] == [row[name] for name in names]


def test_filter_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, id long, part string, n long")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    sets = filter_audit.failed_sets(docs, labels, filter_audit.text_filters("text"))
    assert filter_audit.audit_orders(sets, "ABCDE").count() == 0


# Made-up turns that hold the template's own marks, whole and in parts.
ODD_TEXTS = ["<|end|>", r"<\|user|>", r"a\<\\|b|\>", "<", "|>x", "<|", "\\", "", None, r"\### Assistant: </turn> ok", "$1 \\1"]


def test_every_reply_is_an_example_and_the_turns_can_be_read_back(spark):
    random.seed(1)
    roles = ["user", "assistant", "assistant", "system", None, "end", "a|>b<|", "x|"]
    talks = {n: [(random.choice(roles), random.choice(ODD_TEXTS)) for _ in range(random.randrange(1, 12))] for n in range(40)}
    talks[None] = [("user", "hi"), ("assistant", "hello")]
    turns = [(n, turn, *said) for n, talk in talks.items() for turn, said in enumerate(talk)]
    random.shuffle(turns)
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = {}
    for r in examples.orderBy("example").collect():
        rows.setdefault(r["id"], []).append(r)
    digests = {r["id"]: r for r in chat.conversation_digests(examples).collect()}
    assert digests.keys() == talks.keys() == rows.keys()
    for n, talk in talks.items():
        replies = [text or "" for role, text in talk if role == "assistant"]
        whole = ""
        for r in rows[n]:
            whole += r["prompt"]
            assert r["context"] == whole
            whole += "" if r["reply"] is None else r["reply"] + chat.END
        assert sum(r["reply"] is not None for r in rows[n]) == len(replies)
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in talk)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert digests[n][1:] == (len(talk), digest(said), len("".join(replies)), digest("".join(replies)), len(whole))


def test_repeated_turns_and_no_turns(spark):
    shape = "conv_id long, turn int, role string, text string, id long, example int"
    turns = spark.createDataFrame([(1, 0, "user", "a", 5, 5)] * 2 + [(1, None, "system", "s", 5, 5)], shape)
    assert [r["prompt"] for r in chat.chat_examples(turns).collect()] == ["<|system|>s<|end|><|user|>a<|end|><|user|>a<|end|>"]
    assert chat.conversation_digests(chat.chat_examples(turns.limit(0))).count() == 0


def test_digests_are_read_from_the_contexts(spark):
    turns = spark.createDataFrame([(1, n, role, "hi") for n, role in enumerate(["user", "assistant"] * 2)],
                                  "conv_id long, turn int, role string, text string")
    examples = chat.chat_examples(turns)
    broken = examples.withColumn("context", F.concat(F.lit("<|system|>new<|end|>"), "context"))
    found = [chat.conversation_digests(table).first() for table in (examples, broken)]
    assert [r["n_turns"] for r in found] == [4, 5] and found[0]["turns_sha256"] != found[1]["turns_sha256"]
