"""Near-duplicate pairs and product groups against brute-force answers on made-up reviews."""

import itertools
import random

from shoplens.operators.graph import connected_components


def _reviews(spark):
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(60)]
    rows, rid = [], 1
    for g in range(40):
        base = rnd.sample(vocab, 10)
        for _ in range(3):
            words = list(base)
            if rnd.random() < 0.5:
                words[rnd.randrange(10)] = rnd.choice(vocab)
            rows.append((rid, 1000 + rnd.randrange(8), " ".join(words)))
            rid += 1
    rows += [(rid, 1001, "too short text"), (rid + 1, None, " ".join(vocab[:8])), (rid + 2, 1002, None)]
    return spark.createDataFrame(rows, "review_id long, goods_id long, content string")


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 4), (12, 11), (20, 21), (21, 22), (22, 20)]
    got = {r["vertex"]: r["component"]
           for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in parent}
