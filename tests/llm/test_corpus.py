"""Operators that compare texts with each other, against brute force on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import curriculum, line_dedup, minhash, queries, suffixes, vectors
from shoplens.session import path_exists, released, stored

DOCS = "doc_id long, text string, source string"


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.fixture(scope="module")
def texts():
    random.seed(11)
    words = [f"w{n}" for n in range(400)]
    bases = [random.choices(words, k=random.randrange(3, 90)) for _ in range(25)]
    out = [None, "", " \n", "one", "one"]
    for base in bases:
        for _ in range(4):
            copy = list(base)
            for _ in range(random.randrange(0, 5)):
                copy[random.randrange(len(copy))] = random.choice(words)
            out.append(" ".join(copy))
    return out


def test_near_duplicates(spark, texts):
    def shingles(text):
        found = (text or "").split()
        size = min(4, len(found))
        return {tuple(found[n:n + size]) for n in range(len(found) - size + 1)} if found else set()

    sets = [shingles(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(n, t, None) for n, t in enumerate(texts)], DOCS)
    found = {r["id"]: (r["size"], r["component"]) for r in minhash.near_duplicate_groups(docs, width=4).collect()}
    expected = components(range(len(texts)), linked)
    assert found == {n: (len(sets[n]), expected[n]) for n in range(len(texts))}


def test_a_text_with_many_partners_is_hashed_once(monkeypatch):
    hashed, hashes = [], minhash.shingle_hashes
    monkeypatch.setattr(minhash, "shingle_hashes", lambda text, width: hashed.append(text) or hashes(text, width))
    hub, others = b"a b c d e f", [b"a b c d e f g", b"a b c d e f", b"", b"x y", b"a b c d e f"]
    similar = [True, True, False, False, True]
    for left, right in ((others, [hub] * 5), ([hub] * 5, others)):
        hashed.clear()
        assert minhash.similar_texts(left, right, 4, 75) == similar
        assert len(hashed) == 6


def test_similar_vectors(spark):
    random_ = np.random.default_rng(2)
    base = random_.standard_normal((20, 16))
    rows = [list(map(float, base[n % 20] + random_.standard_normal(16) * 0.2)) for n in range(80)]
    rows += [rows[0], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    usable = [n for n in range(81)]
    unit = np.array([rows[n] for n in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = [(a, b) for a in usable for b in range(a) if unit[a] @ unit[b] >= 0.95]
    expected = components(range(len(rows)), linked)
    found = {r["id"]: (r["n_links"], r["component"]) for r in vectors.similar_vectors(table).collect()}
    assert found == {n: (sum(n in pair for pair in linked), expected[n]) for n in range(len(rows))}


def test_repeated_passages(spark):
    random.seed(4)
    letters = "abcdé "
    passage = ["".join(random.choices(letters, k=160)) for _ in range(3)]
    texts = [None, "", "short", "ab" * 150, "ab" * 90]
    for _ in range(25):
        parts = ["".join(random.choices(letters, k=random.randrange(0, 80))) for _ in range(3)]
        cut = random.choice(passage)
        texts.append(parts[0] + cut[random.randrange(0, 70):] + parts[1] + random.choice(passage) + parts[2])
    seen, expected = set(), {}
    for n, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        expected[n] = (len(gone), sum(at - 1 not in gone for at in gone), bytes(b for at, b in enumerate(data) if at not in gone))
    docs = spark.createDataFrame([(n, t, None) for n, t in enumerate(texts)], DOCS)
    found = suffixes.remove_repeats(docs).select("doc_id", "kept.*").collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["bytes"])) for r in found} == expected


def test_passage_in_many_documents_is_dealt_out(spark):
    random.seed(6)
    draw = lambda size: "".join(random.choices("abcdefgh ", k=size))
    passage = draw(150)
    texts = [draw(60) + passage + draw(60) for _ in range(60)]
    docs = spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], DOCS)

    def covered(**settings):
        found = {}
        for r in suffixes.repeated_ranges(docs, "doc_id", "text", 100, **settings).collect():
            found.setdefault(r["id"], set()).update(range(r["start"], r["end"]))
        return found

    dealt = covered(max_segments=5)
    assert dealt == covered() and set(dealt) == set(range(1, 60))
    assert all(set(range(60, 210)) <= gone for gone in dealt.values())


def test_texts_are_filed_once_and_a_common_passage_brings_few_rows_to_a_task(spark, monkeypatch):
    random.seed(7)
    draw = lambda size: "".join(random.choices("abcdefgh ", k=size))
    passage = draw(400)
    rows = [(n, draw(60) + passage + draw(60)) for n in range(600)]
    rows += [(600, None), (None, passage), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    filed = suffixes.filed_segments(docs.where("doc_id < 600").selectExpr("doc_id AS id", "CAST(text AS BINARY) AS text"), 100)
    assert filed.groupBy("hash").count().agg(F.max("count")).first()[0] >= 600
    assert filed.groupBy("hash", "known").count().agg(F.max("count")).first()[0] < 20

    steps = []
    monkeypatch.setattr(suffixes, "stored", lambda table: steps.append((table, stored(table))) or steps[-1][1])
    gone = suffixes.repeated_ranges(docs, "doc_id", "text", 100).select("id").distinct().collect()
    assert {row["id"] for row in gone} == set(range(1, 600))
    plan, shared = steps[0]
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    # All segments whose hash occurs again, and no others.
    again = filed.where("id IS NOT NULL").groupBy("hash").count().where("count > 1")
    assert shared.count() == again.agg(F.sum("count")).first()[0]


def test_parts_in_another_order_around_a_phrase_are_no_repeat(spark):
    random.seed(8)
    draw = lambda size: "".join(random.choices("abcdefgh ", k=size))
    texts = []
    for _ in range(40):
        phrase, one, other = draw(22), draw(20), draw(20)
        texts += [phrase + one + phrase + other + phrase, phrase + other + phrase + one + phrase]
    docs = spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], DOCS)
    assert suffixes.repeated_ranges(docs, "doc_id", "text", 100).count() == 0


def test_repeated_lines(spark):
    long = " ".join(f"word{n}" for n in range(80))
    docs = spark.createDataFrame([
        (1, f"Short line\nThis line is told twice, really.\n{long}", None),
        (2, "Short line\nTHIS line is told twice... really\nThis one is told only once", None),
        (3, long.replace("word40", "other"), None), (4, None, None), (5, "", None), (None, long, None)], DOCS)
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[1][1] == 0
    assert found[2] == ("Short line\nThis one is told only once", 1)
    assert found[3] == ("", 1)
    assert found[4] == (None, 0) and found[5] == ("", 0) and found[None] == (long, 0)


def test_runs_are_counted_in_all_lines(spark, monkeypatch):
    counted, count = [], line_dedup._commonness
    monkeypatch.setattr(line_dedup, "_commonness", lambda lines: counted.append(lines.count()) or count(lines))
    docs = spark.createDataFrame([(n, f"this is made up line {n}\nand another one after {n}", None) for n in range(50)], DOCS)
    assert line_dedup.repeated_lines(docs).count() == 0 and counted == [100]


def test_finished_steps_leave_no_files(spark):
    table, other = stored(spark.range(5)), stored(spark.range(3))
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    released(table, spark.read.parquet(other.inputFiles()[0]))
    assert not path_exists(spark, folder) and other.count() == 3


def word_edits(left, right):
    row = list(range(len(right) + 1))
    for n, word in enumerate(left, 1):
        before, row[0] = row[0], n
        for m, other in enumerate(right, 1):
            before, row[m] = row[m], min(row[m] + 1, row[m - 1] + 1, before + (word != other))
    return row[-1]


def test_lines_alike_are_found_at_every_length(spark):
    random.seed(5)
    words, lines = [f"w{n}" for n in range(300)], []
    for size in [*range(10, 32), 39, 40, 50, 79, 99, 120, 160, 200]:
        base = random.choices(words, k=size)
        lines.append(base)
        for edits in (1, size // 10, size // 10 + 1):
            copy = list(base)
            for at in sorted(random.sample(range(size), edits), reverse=True):
                copy[at:at + 1] = random.choice([[random.choice(words)], [], [copy[at], random.choice(words)]])
            lines.append(copy)
    linked = [(a, b) for a in range(len(lines)) for b in range(a // 4 * 4, a)
              if 10 * word_edits(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))]
    expected = components(range(len(lines)), linked)
    docs = spark.createDataFrame([(n, " ".join(line), None) for n, line in enumerate(lines)], DOCS)
    gone = {r["id"] for r in line_dedup.repeated_lines(docs).collect()}
    assert gone == {n for n in expected if expected[n] != n} and len(gone) > 50


def test_mix_reaches_its_targets(spark):
    random.seed(8)
    rows = [(n, " ".join(["w"] * random.randrange(0, 50)), random.choice(["a", "b", "c", None])) for n in range(400)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", curriculum.word_count("text"))
    plan = curriculum.plan_mix(docs, curriculum.repeating_weights(docs))
    found = plan.collect()
    assert len(found) == 400 and all(r["taken"] <= 2 * r["size"] for r in found)
    sizes = {r["source"]: r["source_size"] for r in found}
    assert abs(sum({r["source"]: r["target"] for r in found}.values()) - 1.5 * sum(sizes.values())) < 1e-6
    for source in sizes:
        taken = sum(r["taken"] for r in found if r["source"] == source)
        assert abs(taken - next(r["target"] for r in found if r["source"] == source)) < 1
    mix = curriculum.mixed(plan).collect()
    assert sum(len(r["text"].split()) for r in mix) == sum(r["taken"] for r in found)
    assert all(0 <= r["position"] <= 1 for r in mix)
    heavy = [r["position"] for r in mix if r["source"] == "a"]
    light = [r["position"] for r in mix if r["source"] == "c"]
    assert sum(heavy) / len(heavy) < sum(light) / len(light)


def test_places_in_the_mix_follow_the_positions(spark, tmp_path):
    random.seed(9)
    rows = [(n // 2, " ".join(["w"] * random.randrange(0, 50)), random.choice(["a", "b", None])) for n in range(200)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["size"]) for r in found) == sorted((n, len(text.split())) for n, text, _ in rows)
    copies = sorted((place, position) for r in found for place, position in zip(r["places"], r["positions"], strict=True))
    assert [place for place, _ in copies] == list(range(len(copies)))
    assert [position for _, position in copies] == sorted(position for _, position in copies)
    for source_size, target in {(r["source_size"], r["target"]) for r in found}:
        assert abs(sum(r["taken"] for r in found if r["source_size"] == source_size) - target) < 1


def test_mix_of_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(n, "one two three", "a") for n in range(4)], DOCS)
    names = ["weight", "target", "source_size", "taken", "positions", "position", "copy", "words"]
    clashing = docs.withColumns({name: F.lit("x") for name in names}).withColumn("size", curriculum.word_count("text"))
    mix = curriculum.mixed(curriculum.plan_mix(clashing, curriculum.repeating_weights(clashing)))
    assert len(set(mix.columns)) == len(mix.columns)
    assert sum(len(r["text"].split()) for r in mix.collect()) == 18


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert minhash.near_duplicate_groups(docs).count() == 0
    assert suffixes.remove_repeats(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    sized = docs.withColumn("size", curriculum.word_count("text"))
    assert curriculum.plan_mix(sized, curriculum.repeating_weights(docs)).count() == 0
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
