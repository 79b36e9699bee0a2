"""Ranked search against brute force over made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from dwellkit.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, k):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    total = sum(1 for _, c in held if c)
    length = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = Counter()
    for item, text in set(items):
        scored = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * total // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text))
            if score > 0:
                scored.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1):
            out[item, rank, i, -score] += 1
    return out


@pytest.mark.parametrize("bucket", [8, 4096])
def test_matches_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(lexical, "BUCKET", bucket)
    rng = random.Random(3)
    words = ["w%d" % i for i in range(150)] + ["Éa", "éa", "x_y", "ß9", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "--"]) for w in rng.choices(words, weights, k=n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(500)]
    docs += docs[:20] + [(600 + i, docs[3][1]) for i in range(30)] + [(None, docs[5][1]), (None, None), (700, None), (701, ""), (702, " .,"), (703, "W1 " * 9000)]
    items = [(i, docs[7 * i][1].upper() if i % 3 else text(12)) for i in range(30)] + [(1, text(5)), (2, None), (None, "w3 w90"), (5, "nowhere"), (6, "")]
    items += items[:3]
    table = spark.createDataFrame([(*d, "s", 1.0) for d in docs], "doc_id long, text string, item string, score double").repartition(3)
    asked = spark.createDataFrame([(*i, "n") for i in items], "item_id long, text string, rank string")
    found = Counter(tuple(r) for r in lexical.best_documents(table, asked, 10).collect())
    assert found == _brute(docs, items, 10)


def test_groups_of_items_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 3} b{i}") for i in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i} b{i}") for i in range(3)], "item_id long, text string")
    whole = lexical.best_documents(docs, items).collect()
    monkeypatch.setattr(lexical, "GROUP", 6)
    assert set(lexical.best_documents(docs, items).collect()) == set(whole) and len(whole) == 20
    assert lexical.best_documents(docs.limit(0), items).count() == 0
    assert lexical.best_documents(docs, items.limit(0)).count() == 0


def test_buckets_are_pruned():
    """A query whose worst result is out of reach looks at no document."""
    import numpy as np
    import pyarrow as pa

    impacts = lexical.Impacts(1000, 50_000, np.array([1, 900]))
    lists = [pa.array([[0, 1], [1], [1]], pa.list_(pa.int32())), pa.array([[1, 1], [3], [1]], pa.list_(pa.int32()))]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array([50, 50, 50]), *lists], ["doc_id", "n", "terms", "times"])
    bucket = lexical.Bucket(next(lexical._norms(impacts)(iter([batch]))), impacts)
    query, times = np.array([0, 1]), np.array([1, 1])
    rows, scores = bucket.search(query, times, 1)
    assert rows.tolist() == [0, 1, 2]
    assert bucket.search(query, times, int(scores[0]))[0].tolist() == [0]
    assert bucket.search(query, times, int(scores[0]) + 1)[0].tolist() == []
