"""Finds licence notices: stated phrases, and blocks of text that contain a notice template.

Template matching is an exact containment join between the templates and the blocks of every
document.  A block is a line, or a paragraph of several lines.  It matches a template when it
holds at least ``threshold`` of the template's distinct words.  Template words are ordered by
how many documents of the whole corpus hold them, rarest first.  A block can only match if it
holds a word of the template's prefix in that order, so most blocks are dismissed after one set
intersection; the length and positional bounds dismiss most of the rest before the exact count.

NULL and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import WORD, utf8, words

#: Phrases that name a licence outright, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Usual wording of licence notices, as (label, notice).
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)

#: Templates and phrases travel with every task, so together they may hold this many bytes.
MAX_TEMPLATE_BYTES = 4_000_000

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How many documents hold each word of ``vocabulary``, counted over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(vocabulary.intersection(words(value.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    counted = docs.select(utf8(text).alias("text")).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class TemplateIndex:
    """Templates as word sets in global order, found by the words of their prefixes."""

    def __init__(self, templates, frequencies: dict[bytes, int], threshold: float):
        self.sets, self.order, self.by_word = [], {}, defaultdict(list)
        vocabulary = {w for _, notice in templates for w in words(notice.encode())}
        for rank, word in enumerate(sorted(vocabulary, key=lambda w: (frequencies.get(w, 0), w))):
            self.order[word] = rank
        for label, notice in templates:
            ranked = sorted(set(words(notice.encode())), key=self.order.__getitem__)
            need = math.ceil(threshold * len(ranked) - 1e-9)
            if not need:
                continue
            for position, word in enumerate(ranked[:len(ranked) - need + 1]):
                self.by_word[word].append((len(self.sets), position))
            self.sets.append((label, frozenset(ranked), need))
        self.keys = frozenset(self.by_word)

    def matches(self, block: set[bytes]) -> list[tuple[str, float]]:
        """(label, share of the template held) of the templates that ``block`` contains.

        A template whose words all stand in another matched template is left out: the notice of a
        licence variant also holds the words of the plain licence.
        """
        known = sorted(block & self.order.keys(), key=self.order.__getitem__)
        tried, found = set(), []
        for at, word in enumerate(known):
            for template, position in self.by_word.get(word, ()):
                if template in tried:
                    continue
                tried.add(template)
                label, tokens, need = self.sets[template]
                if len(block) < need or min(len(tokens) - position, len(known) - at) < need:
                    continue
                held = len(tokens & block)
                if held >= need:
                    found.append((label, held / len(tokens), tokens))
        return [(label, share) for label, share, tokens in found if not any(tokens < other for *_, other in found)]


def blocks(text: bytes) -> Iterator[bytes]:
    """Every line of ``text``, and every paragraph of more than one line."""
    for paragraph in re.split(rb"\n[ \t\r]*\n", text):
        lines = paragraph.split(b"\n")
        yield from lines
        if len(lines) > 1:
            yield paragraph


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                  templates=TEMPLATES, threshold: float = 0.9, output: str = "license") -> DataFrame:
    """``docs`` with a struct column ``output`` (see ``RESULT``); an existing column of that name is replaced.

    ``n_base`` counts the places of the stated phrases, ``first_word`` and ``last_word`` are the word
    positions of the first and last one.  ``labels`` adds the labels of matched templates.  ``score`` is 1
    with a stated phrase, else the share of the best matching template that one block holds.
    """
    phrases = PHRASES if phrases is None else phrases
    size = sum(map(len, phrases)) + sum(len(notice) for _, notice in templates)
    if size > MAX_TEMPLATE_BYTES:
        raise ValueError(f"phrases and templates hold {size} bytes; at most {MAX_TEMPLATE_BYTES} are sent to each task")
    vocabulary = {w for _, notice in templates for w in words(notice.encode())}
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary, text), threshold)
    stated = [(words(phrase.encode()), label) for phrase, label in phrases.items()]
    last_words = {phrase[-1] for phrase, _ in stated}

    def places(found: list[bytes]) -> list[tuple[int, str]]:
        at = []
        for phrase, label in stated:
            start = -1
            while True:
                try:
                    start = found.index(phrase[0], start + 1)
                except ValueError:
                    break
                if found[start:start + len(phrase)] == phrase:
                    at.append((start, label))
        return at

    def scan(value: bytes) -> tuple:
        text = value.lower()
        found = WORD.findall(text)
        distinct = set(found)
        base = places(found) if not last_words.isdisjoint(distinct) else []
        score, labels = 0.0, {label for _, label in base}
        if not index.keys.isdisjoint(distinct):
            for block in blocks(text):
                held = set(WORD.findall(block))
                if not index.keys.isdisjoint(held):
                    for label, share in index.matches(held):
                        labels.add(label)
                        score = max(score, share)
        starts = [at for at, _ in base]
        return (len(found), len(base), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)), 1.0 if base else score)

    names = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([scan(t) for t in texts], columns=names)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(output, scanned(utf8(text)))
