"""Nearest vectors, near copies, link components and passage removal, against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from fitserve.llm import components, neighbours, simhash, substrings
from fitserve.sources.tables import read_table
from tests.conftest import data_dir


def words_of(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_nearest_matches_full_scan(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 16)).round(3)
    vectors[100:400] = vectors[7]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [float("inf")] * 16), (2020, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS rank", "'x' AS score")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20, shard_rows=300, query_rows=30).collect()
    exact = vectors.astype(np.float32).astype(float)
    hits = 0
    for query in range(0, 900, 20):
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        scores = (exact * exact[query]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert all(abs(s - scores[i]) < 1e-12 for _, i, s in got)
        assert [i for _, i, _ in got] == sorted((i for _, i, _ in got), key=lambda i: (-scores[i], i))
        hits += len({i for _, i, _ in got} & set(want))
    assert hits >= 0.9 * 20 * 45
    assert {r["query_id"] for r in found} == set(range(0, 900, 20))


def test_nearest_returns_all_candidates_when_few(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 0"), k=20).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 1, 0.5), (2, 1, 0.5)]
    assert neighbours.nearest(table.limit(0), table, k=20).count() == 0


@pytest.mark.parametrize("size", [1e-170, 1e150])
def test_nearest_ends_for_components_of_any_size(spark, size):
    rows = [(i, [size * (i % 7 + 1), size * (i % 11 - 5)]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert nearest_count(table) == 20


def nearest_count(table):
    return neighbours.nearest(table, table.where("vec_id = 0"), k=20).count()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_nearest_finds_nine_in_ten(spark, scale):
    table = read_table(spark, data_dir(scale), "embeddings")
    usable = {r["vec_id"]: np.array(r["embedding"]) for r in neighbours.usable_vectors(table).collect()}
    ids, vectors = np.array(sorted(usable)), np.stack([usable[i] for i in sorted(usable)])
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20).groupBy("query_id").agg({"vec_id": "collect_set"}).collect()
    hits = 0
    for query, got in found:
        order = [i for i in ids[np.lexsort((ids, -(vectors @ usable[query])))] if i != query]
        hits += len(set(order[:20]) & set(got))
    assert hits >= 0.9 * 20 * len(found)


def plain_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, reach):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= reach and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_copies_match_all_pairs(spark):
    r = random.Random(8)
    texts = [" ".join(r.choice(["Oak", "elm", "ash", "fir", "yew", "é"]) for _ in range(r.choice([0, 1, 2, 3, 60, 300]))) for _ in range(60)]
    texts += [t + " Oak" for t in texts[:25]] + texts[:10] + [None, "", " \n"]
    table = spark.createDataFrame([(i * 3 + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in simhash.link_near(table, shard_rows=20, sample=70).collect()}
    prints = {i * 3 + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == plain_components(prints, 3)


def test_drop_near_copies_keeps_one_of_each(spark):
    rows = [(5, "a b c d", "x"), (2, "a b c d", "y"), (2, "a b c d", "y"), (9, "entirely other words here", "z"), (None, "a b c d", "n")]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.drop_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    assert simhash.drop_near_copies(table.limit(0)).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(1, "a b c d"), (1, "entirely other words here"), (2, "a b c d"), (1, "a b c d")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == rows[:2]


def test_vantage_tree_keeps_linked_pairs_together():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = points ^ (np.uint64(0b10101) << rng.integers(0, 59, 3000, dtype=np.uint64))
    tree = simhash.VantageTree(points, 3000, 3, 300)
    where = [{(i, s) for i, s in zip(*map(np.ndarray.tolist, tree.route(x)))} for x in (points, near)]
    assert tree.shards > 4
    assert {i for i, _ in where[0] & where[1]} == set(range(3000))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_chains_and_stars(spark, seed):
    r = random.Random(seed)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(r.randrange(200, 260), r.randrange(200, 260)) for _ in range(45)]
    r.shuffle(links)
    got = {x["id"]: x["root"] for x in components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    label = {i: i for link in links for i in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert got == {i: root for i, root in label.items() if i != root}


def plain_removal(rows, window):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        words, cut = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                cut.update(range(start, start + window))
            seen.add(passage)
        out.append((doc_id, len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut)))
    return sorted(out)


@pytest.mark.parametrize("letters", ["ab", "abcdefghij"])
def test_repeats_match_brute_force(spark, letters):
    r = random.Random(len(letters))
    passages = [" ".join(r.choice(letters) for _ in range(r.randrange(10, 70))) for _ in range(12)]
    rows = [(i - i % 7 // 6, "\n".join(r.choice(passages) for _ in range(r.randrange(0, 4)))) for i in range(50)]
    rows += [(90, None), (91, " \t "), (92, "x " * 400), (93, "x " * 400), (93, "x " * 400), (94, "é\xa0ü " * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' AS copy_of", "7 AS n_words")
    for size in (400, 1 << 20):
        found = substrings.remove_repeats(table, shard_bytes=size)
        assert sorted((x["doc_id"], x["n_words"], x["n_removed"], x["text"]) for x in found.collect()) == plain_removal(rows, 20)


def test_repeats_of_rows_without_id_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    table = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    found = {x["doc_id"]: x["n_removed"] for x in substrings.remove_repeats(table).collect()}
    assert found == {None: 0, 1: 0, 2: 30}
    assert substrings.remove_repeats(table.limit(0)).count() == 0
