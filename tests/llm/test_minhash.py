"""Near copies by word overlap against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from fitserve.llm import minhash


def plain_set(text, shingle=4):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def plain_components(rows, percent=80):
    sets = [(i, plain_set(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    links = [(a, b) for n, (a, x) in enumerate(sets) for b, y in sets[:n] if x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label, sets


def near_texts():
    r = random.Random(6)
    def fresh(n):
        return [r.choice("Oak elm ash fir yew é box may bay fig".split()) + str(r.randint(0, 60)) for _ in range(n)]
    texts = [" ".join(fresh(n)) for n in (1, 2, 3, 4, 5, 6, 9, 20, 60, 400) for _ in range(6)]
    for size in (12, 40, 150):  # groups of near copies, some just inside the limit and some just outside
        base = fresh(size)
        for _ in range(90):
            copy = list(base)
            for _ in range(r.randint(0, max(1, size // 25))):
                copy[r.randrange(size)] = r.choice(fresh(1))
            texts.append(" ".join(copy if r.random() < 0.7 else copy[r.randint(0, size // 8) :]))
    texts += [t.upper() for t in texts[:20]] + texts[40:60] + [None, "", " \n", "Oak1"]
    r.shuffle(texts)
    return texts


def test_components_match_all_pairs(spark):
    rows = [(i * 5 + 2, t) for i, t in enumerate(near_texts())]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, root string, key int")
    found = {r["doc_id"]: r for r in minhash.link_similar(table, part_shingles=2000).collect()}  # large bands are dealt to parts
    label, sets = plain_components(rows)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets}
    assert {i: r["component_id"] for i, r in found.items()} == label
    assert {i: r["kept"] for i, r in found.items()} == {i: i == c for i, c in label.items()}


def test_rows_without_or_with_repeated_ids(spark):
    table = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (9, "A B c"), (9, "d e f"), (8, "d e f"), (9, "d e f")], "doc_id int, text string")
    found = sorted(map(tuple, minhash.link_similar(table).collect()), key=repr)
    assert found == sorted([(None, 1, None, True), (7, 1, 7, True), (9, 1, 7, False), (9, 1, 8, False), (8, 1, 8, True), (9, 1, 8, False)], key=repr)
    assert minhash.link_similar(table.limit(0)).count() == 0


def test_estimates_follow_the_true_similarity():
    rng = np.random.default_rng(9)
    for size in (3, 50, 700):
        errors = []
        for _ in range(200):
            drawn = np.unique(rng.integers(1, 1 << 62, size * 2).astype(np.uint64))
            cut = size // 2
            a, b = np.sort(drawn[: size + cut]), np.sort(drawn[cut:])
            x = minhash.sketches([a, b])
            true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            errors.append(minhash.estimate(x[:1], x[1:], np.array([float(len(a))]), np.array([float(len(b))]))[0] - true)
        assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05
