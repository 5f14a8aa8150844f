"""The quality classifier's held-out accuracy, the rules' statistics, and the whole pipeline."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np

import corpus_pipeline
from fitserve.llm import outliers, quality, simhash, substrings
from fitserve.sources.tables import read_table


def prose(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("aeiounrst") for _ in range(r.randrange(2, 9))) for _ in range(n)) + "."


def test_classifier_separates_held_out_documents(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    scored = quality.score_quality(documents, labels)
    assert scored.count() == documents.count()
    held = scored.where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").collect()
    assert sum(r["predicted"] == r["quality"] for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)


def test_classifier_without_labels_and_with_odd_rows(spark):
    table = spark.createDataFrame([(1, None), (2, ""), (None, "x y"), (4, "a " * 90_000), (4, "b")], "doc_id long, text string").selectExpr("*", "1 AS upper")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r["score"] for r in quality.score_quality(table, none).collect()] == [0.5] * 5
    one = spark.createDataFrame([(i, 1) for i in range(1, 9)], "doc_id long, quality int")
    assert {r["predicted"] for r in quality.score_quality(table, one).collect()} == {1}
    assert quality.drop_low_quality(table, one).columns == table.columns


def plain_statistics(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    times = collections.Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_counts(spark):
    r = random.Random(3)
    texts = [None, "", "a", "a b", "a a a", "a a a a", "a b c a b c", "a b c d\na b c d\n\n \na b c d", "\x0b x \x1c|<>\xa0é", "word " * 20_000]
    texts += ["".join(r.choice("ab \n|") for _ in range(r.randrange(120))) for _ in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS n_words")
    for x in outliers.text_statistics(table).collect():
        assert (x["n_words"], x["word_chars"], x["n_symbols"], x["n_dup_lines"], x["n_repeat_words"]) == plain_statistics(texts[x["doc_id"]])


def test_rules_reject_outliers_and_keep_prose(spark):
    r = random.Random(9)
    good = [(i, prose(r, r.randrange(60, 300)), r.choice(["en", None]), "hot" if i % 3 else f"s{i % 5}") for i in range(600)]
    bad = [(1000 + i, re.sub(" ", "&&& ", prose(r, 200)), "en", "hot") for i in range(40)]
    short = [(2000, None, "en", "hot"), (2001, "few words", None, None), (2002, "again and again " * 40, "xx", None)]
    table = spark.createDataFrame(good + bad + short, "doc_id long, text string, lang string, source string")
    kept = {x["doc_id"]: x["kept"] for x in outliers.judge_documents(table).collect()}
    assert len(kept) == 643
    assert sum(kept[i] for i, *_ in good) >= 595
    assert not any(kept[i] for i, *_ in bad + short)
    assert outliers.judge_documents(table.limit(0)).count() == 0


def test_small_source_is_judged_by_its_own_style(spark):
    r = random.Random(4)
    plain = [(i, prose(r, r.randrange(60, 300)), "en", f"s{i % 4}") for i in range(240)]
    marked = [(1000 + i, re.sub(" ", " | ", prose(r, r.randrange(60, 300))), "en", "tables") for i in range(40)]
    table = spark.createDataFrame(plain + marked, "doc_id long, text string, lang string, source string")
    assert outliers.judge_documents(table).where("kept").count() >= 275


def plain_spread(x, floor, steps=4):
    """Centre and covariance of the closest half of `x`, step by step."""
    centre = np.median(x, axis=0)
    spread = np.diag(np.maximum(1.4826 * np.median(abs(x - centre), axis=0), floor) ** 2)
    for _ in range(steps):
        off = x - centre
        distance = (off * np.linalg.solve(spread, off.T).T).sum(axis=1)
        close = x[distance <= np.sort(distance)[math.ceil(len(x) / 2) - 1]]
        centre, spread = close.mean(axis=0), np.cov(close.T, bias=True)
    return centre, spread


def test_robust_spread_matches_plain_version(spark):
    rng = np.random.default_rng(2)
    groups = {g: np.vstack([rng.normal(0, (1, 2), (701, 2)) @ [[1, 0.4], [0, 1]], rng.normal((30, -40), 1, (300, 2))]) + i for i, g in enumerate("ab")}
    table = spark.createDataFrame([(g, *map(float, row)) for g, x in groups.items() for row in x], "g string, x double, y double")
    for r in outliers.robust_spread(table, ["g"], ["x", "y"], [0.01, 0.01]).collect():
        centre, spread = plain_spread(groups[r["g"]], 0.01)
        assert r["n"] == 1001
        assert np.allclose([r["c0"], r["c1"]], centre, atol=0.1)
        assert np.allclose([r["v00"], r["v10"], r["v11"]], [spread[0, 0], spread[1, 0], spread[1, 1]], rtol=0.15, atol=0.1)


def test_sources_of_every_size_follow_one_rule(spark):
    r = random.Random(7)
    plain = [(i, prose(r, r.randrange(60, 300)), "en", "large") for i in range(300)]
    for size in (3, 19, 21, 60):
        some = [(1000 + i, prose(r, r.randrange(60, 300)), "en", "small") for i in range(size)]
        table = spark.createDataFrame(plain + some, "doc_id long, text string, lang string, source string")
        assert outliers.judge_documents(table).where("kept AND source = 'small'").count() >= size - 1


def test_columns_may_have_any_name(spark):
    r = random.Random(8)
    table = spark.createDataFrame([(i, prose(r, 80), "en", "s") for i in range(30)], "doc_id long, text string, lang string, source string")
    table = table.selectExpr("*", "1 AS distance", "2 AS kept", "3 AS copy", "4 AS places", "5 AS sizes", "6 AS shard", "7 AS rest", "8 AS w", "9 AS c0")
    assert outliers.judge_documents(table).where("kept").count() >= 29
    for cleaned in (outliers.drop_outliers(table), substrings.remove_repeats(table), simhash.drop_near_copies(table)):
        assert cleaned.count() >= 29
        assert set(table.columns) <= set(cleaned.columns)
        assert tuple(cleaned.select("distance", "kept", "copy", "places", "sizes", "shard", "rest", "w", "c0").first()) == tuple(range(1, 10))


def test_filters_judge_rows_that_share_an_id_apart(spark, sf001):
    r = random.Random(6)
    good = [(i, prose(r, 100), "en", "s") for i in range(60)]
    bad = [(5, "few words", "en", "s"), (None, "few words", "en", "s")]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")
    assert sorted(x["doc_id"] for x in outliers.drop_outliers(table).collect()) == list(range(60))
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    same = quality.drop_low_quality(documents.selectExpr("*", "1 AS upper").unionByName(documents.selectExpr("* except (doc_id)", "CAST(NULL AS long) AS doc_id", "1 AS upper")), labels)
    assert same.where("doc_id IS NULL").count() == same.where("doc_id IS NOT NULL").count() < documents.count()


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    left, columns = docs, docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, sf0001)
        assert left.columns == columns
        assert left.join(before, "doc_id", "left_anti").count() == 0
    packed = corpus_pipeline.run(spark, sf0001)
    assert os.path.isdir(sf0001)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in left.collect()}
