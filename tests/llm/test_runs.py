"""Periodic runs against a version that tries every start and period."""

from __future__ import annotations

import hashlib
import random
import re

from fitserve.llm import runs


def plain_runs(seq, least):
    found = set()
    n = len(seq)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            if seq[i] != seq[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and seq[j] == seq[j + q]:
                j += 1
            length = j + q - i
            if length >= max(least, 2 * q) and not any(s == i and m == length for s, m, _ in found):
                found.add((i, length, q))
            i = j
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences():
    r = random.Random(3)
    for _ in range(400):
        seq = [r.randint(1, r.choice([1, 2, 3])) for _ in range(r.randint(0, 40))]
        least = r.choice([1, 2, 5, 12])
        got = sorted(map(tuple, runs.find_runs(seq, least).tolist()), key=lambda x: (x[0], x[2]))
        assert got == plain_runs(seq, least), (seq, least)


def odd_texts():
    r = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "é\xa0x y\x0b" * 9, "ha ha " * 3000, "Oak oak " * 6]
    for _ in range(120):
        base = [r.choice("abcdefgh") * r.randint(1, 2) for _ in range(r.randint(5, 120))]
        at, period = r.randrange(len(base)), r.randint(1, 20)
        loop = base[at : at + period] * r.randint(1, 5)
        texts.append(r.choice([" ", "\n"]).join([*base[:at], *loop[: r.randint(1, len(loop))], *base[at:], *base[:at]]))
    return texts


def test_report_matches_plain_version(spark):
    texts = odd_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "b c " * 7, "x"), (None, "b", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    want = []
    for doc_id, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        found = plain_runs(words, 12)
        dropped = {i for s, n, q in found for i in range(s + q, s + n)}
        best = max(found, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in found)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        want.append((doc_id, len(found), *longest, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept))))
    got = [tuple(r) for r in runs.run_report(table).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert runs.run_report(table.limit(0)).count() == 0


def test_other_columns_stay(spark):
    table = spark.createDataFrame([(1, "a b " * 8, "kept")], "doc_id long, text string, start string")
    row = runs.collapse_runs(table).first()
    assert (row["start"], row["text"], [tuple(r) for r in row["runs"]]) == ("kept", "a b", [(0, 16, 2)])
