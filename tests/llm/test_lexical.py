"""Ranked lexical search against a scan of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from fitserve.llm import lexical


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(documents, items, k):
    counts = {i: Counter(terms_of(t)) for i, t in documents if terms_of(t)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    having = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text))
            scores += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_ranking_matches_full_scan(spark):
    r = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "naïve", "日本", "A1b"]
    def text(n):
        return "".join(r.choice(vocabulary[: r.choice([5, 65])]) + r.choice([" ", "-", "\n", "\x7f", " "]) for _ in range(n))
    documents = [(i * 7, text(r.choice([0, 1, 5, 40, 300]))) for i in range(700)]
    documents += [(10_000 + i, documents[3][1]) for i in range(30)] + [(20_000, None), (20_001, "?!")]
    items = [(i, text(r.choice([1, 8, 30]))) for i in range(25)] + [(90, None), (91, ""), (92, "unknownterm"), (93, documents[3][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*items, (None, "w1")], "item_id int, text string")
    want = plain_ranking(documents, items, 10)
    assert sorted(map(tuple, lexical.rank_documents(table, asked, k=10, shard_rows=150).collect())) == want
    assert sorted(map(tuple, lexical.rank_documents(table, asked, k=10, block_bytes=500).collect())) == want
    assert lexical.rank_documents(table.limit(0), asked).count() == 0
    assert lexical.rank_documents(table, asked.limit(0)).count() == 0


def test_distant_balls_are_never_opened():
    rng = np.random.default_rng(1)
    topic = np.repeat(np.arange(8), 250)  # documents of eight topics with terms of their own
    numbers = topic[:, None] * 10 + np.argsort(rng.random((2000, 10)), axis=1)[:, :6]
    values = rng.integers(300_000, 900_000, numbers.size)
    shard = lexical.Shard(np.arange(2000), np.arange(6, 12_001, 6), numbers.ravel(), values, 80)
    queries = lexical.Queries([0], [[20, 21, 22]], [np.array([9000, 5000, 7000])])
    best = [[]]
    assert shard.search(queries, best, 10) < 600
    full = np.zeros(80, np.int64)
    full[[20, 21, 22]] = 9000, 5000, 7000
    scores = (full[numbers] * values.reshape(numbers.shape)).sum(axis=1)
    assert sorted(best[0], reverse=True) == [(scores[i], -i) for i in np.lexsort((np.arange(2000), -scores))[:10]]
