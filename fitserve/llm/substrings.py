"""Removing passages that occurred earlier in the corpus, with automata of repeated phrases.

A passage of `window` words that occurs twice contains a phrase that occurs twice. So the corpus is
first searched for repeated phrases: of every `window` words, the phrase with the smallest hash is
taken, and the phrases taken more than once are confirmed. Documents are dealt to shards by ranges
of doc_id. Each shard compiles the repeated phrases that occur in it into an Aho-Corasick automaton
and runs its whole texts through it. Only passages around a phrase found there can be repeated;
these are counted over the corpus, and all but the first occurrence of each is removed.
"""

from __future__ import annotations

import math
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitserve.llm.tokens import words

_BASE = 0x9E3779B97F4A7C15
_COPY = 40  # a place is a word's number in its text, plus the row's number among those of one doc_id times 2**40
_LETTERS = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)  # a random number for each byte


class Powers:
    """Powers of the base and of its inverse modulo 2**64, extended as far as they are asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE, -size, 1 << 64))])
        return self.up[:n], self.down[:n]


_POWERS = Powers()


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each `values[start:end]`: the polynomial in its values, whatever its place, then mixed."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    found = (sums[ends] - sums[starts]) * down[starts]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def word_hashes(found: list[str], block: int = 50_000) -> np.ndarray:
    """A 64-bit hash of each word; texts are hashed in blocks of words."""
    parts = [np.zeros(0, np.uint64)]
    for at in range(0, len(found), block):
        data = np.frombuffer(" ".join(found[at : at + block]).encode(), np.uint8)
        gaps = np.nonzero(data == 32)[0]
        parts.append(_run_hashes(_LETTERS[data], np.concatenate([[0], gaps + 1]), np.append(gaps, len(data))))
    return np.concatenate(parts)


def passage_hashes(hashed: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the `length` words from each word on, or from the words `at` on."""
    if at is None:
        at = np.arange(max(0, len(hashed) - length + 1))
    return _run_hashes(hashed, at, at + length) if len(at) else np.zeros(0, np.uint64)


def _slide(values: np.ndarray, span: int, take) -> np.ndarray:
    """`take` (np.minimum or np.maximum) over every `span` neighbouring values."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values, width = take(values[: len(values) - step], values[step:]), width + step
    return values


def smallest_of_each(hashes: np.ndarray, span: int) -> np.ndarray:
    """Places of the hashes that are the smallest of some `span` neighbours; equal passages give equal places."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    edge = np.zeros(span - 1, np.uint64)
    lowest = np.concatenate([edge, _slide(hashes, span, np.minimum), edge])
    return np.nonzero(hashes == _slide(lowest, span, np.maximum))[0]


def _phrases(documents: DataFrame, bounds: np.ndarray, window: int, phrase: int) -> DataFrame:
    """One place of each phrase taken in a batch and shard, and whether there are more. Of equal texts in a batch one is read."""

    def run(batches):
        for batch in batches:
            parts, seen = [], set()
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "copy", "text")))
            for doc_id, copy, text in sorted(rows, key=lambda row: row[:2]):  # so that only later copies are left out
                if text in seen:
                    continue
                seen.add(text)
                hashes = passage_hashes(word_hashes(words(text)), phrase)
                at = smallest_of_each(hashes, window - phrase + 1)
                parts.append((hashes[at].view(np.int64), np.full(len(at), doc_id), at + (copy << _COPY)))
            if parts:
                found = pd.DataFrame(dict(zip(("hash", "doc_id", "place"), map(np.concatenate, zip(*parts)))))
                keys = [found["hash"], np.searchsorted(bounds, found["doc_id"], side="right")]
                found["more"] = found.groupby(keys)["place"].transform("size") > 1
                found = found[~pd.DataFrame(dict(enumerate(keys))).duplicated().to_numpy()]
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return documents.mapInArrow(run, "hash long, doc_id long, place long, more boolean")


def _later_copies(documents: DataFrame) -> DataFrame:
    """Rows whose whole text an earlier row has: doc_id and place, with start -1."""
    prints = documents.select("doc_id", "copy", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    order = F.struct("doc_id", "copy")
    first = prints.groupBy("a", "b").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = prints.join(first, ["a", "b"]).where(order > F.col("first"))
    return later.select("doc_id", (F.shiftleft("copy", _COPY) - 1).alias("place"))


def _search_shard(texts: pd.DataFrame, places: pd.DataFrame, window: int, phrase: int) -> pd.DataFrame:
    """The passages of a shard whose phrase is repeated.

    `places` gives one place of each repeated phrase; the automaton finds all of them. A passage's
    first occurrence in the shard has a row with its hash as key, and n = 0. Later ones are surely
    repeats; n neighbouring ones share a row. So do all passages of a later copy of a whole text,
    which `places` marks by the start -1.
    """
    texts = texts.sort_values(["doc_id", "copy"]).reset_index(drop=True)
    starts = (places["place"] + 1) % (1 << _COPY) - 1
    copies = (places["place"] + 1) // (1 << _COPY)
    known = starts.groupby([places["doc_id"], copies]).agg(list).to_dict() if len(places) else {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    keys = list(zip(texts["doc_id"], texts["copy"]))
    for key, text in zip(keys, texts["text"]):
        at = [x for x in known.get(key, ()) if x >= 0]
        if at:
            found = words(text)
            for start in at:
                automaton.add_word(f" {' '.join(found[start : start + phrase])} ")
    if len(automaton):
        automaton.make_automaton()
    none = np.zeros(0, np.int64)
    parts, runs = [(none, none, none)], [(none, none, none)]
    for row, (key, text) in enumerate(zip(keys, texts["text"])):
        found = words(text)
        n = len(found) - window + 1
        if n < 1:
            continue
        if -1 in known.get(key, ()):
            runs.append(([row], [0], [n]))
            continue
        ends = np.fromiter((end for end, _ in automaton.iter(f" {' '.join(found)} ")), np.int64) if len(automaton) else none
        if not len(ends):
            continue
        # A match ends at the space after its last word; k words and their spaces take up the sum of k lengths and k.
        last = np.searchsorted(np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1), ends)
        hashed = word_hashes(found)
        phrases = passage_hashes(hashed, phrase)
        repeated = np.full(len(phrases), np.iinfo(np.uint64).max)
        repeated[last - phrase + 1] = phrases[last - phrase + 1]
        span = window - phrase + 1
        at = np.nonzero(_slide(repeated, span, np.minimum) == _slide(phrases, span, np.minimum))[0]
        parts.append((passage_hashes(hashed, window, at).view(np.int64), np.full(len(at), row), at))
    hashes, rows, starts = map(np.concatenate, zip(*parts))
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    again, at = rows[~first], starts[~first]
    opens = np.nonzero((np.diff(again, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))[0]
    runs.append((again[opens], at[opens], np.diff(np.append(opens, len(again)))))
    run_rows, run_starts, run_sizes = (np.concatenate(x).astype(np.int64) for x in zip(*runs))
    row = np.concatenate([rows[first], run_rows])
    doc_id = texts["doc_id"].to_numpy(np.int64)[row]
    place = np.concatenate([starts[first], run_starts]) + (texts["copy"].to_numpy(np.int64)[row] << _COPY)
    # A run's key only has to spread the runs.
    spread = (doc_id[len(row) - len(run_rows) :] * 1_000_003 + run_starts).view(np.uint64) * np.uint64(_BASE)
    return pd.DataFrame({
        "key": np.concatenate([hashes[first], spread.view(np.int64)]), "doc_id": doc_id, "place": place,
        "n": np.concatenate([np.zeros(first.sum(), np.int64), run_sizes]),
    })


def remove_repeats(documents: DataFrame, window: int = 20, phrase: int = 6, shard_bytes: int = 8 << 20) -> DataFrame:
    """Remove every word that lies in a passage of `window` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same document; passages
    are judged on the texts as given. Words are what ASCII white space separates. The result has the
    columns of `documents`, with text replaced by the words that stay, joined by single spaces, and
    with n_words and n_removed. A null text counts as empty, and documents of which nothing stays
    keep their row. Rows that share a doc_id count as one after another in the order of their texts;
    rows without doc_id take no part and lose nothing.

    A task holds one shard of about `shard_bytes` of text, or a single longer document.
    """
    others = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    # The other columns travel as one, so that their names can't clash with those used here.
    texts = documents.select("doc_id", F.struct(*others).alias("rest"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("doc_id").orderBy("text")
    known = texts.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = known.select(F.sum(F.octet_length("text")), F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    shards = max(1, math.ceil((total[0] or 0) / shard_bytes))
    shares = [i / shards for i in range(1, shards)] or [0.5]
    bounds = np.array(known.select(F.percentile_approx("doc_id", shares, 20 * shards)).first()[0] or [0], np.int64)
    # Numbering rows that share an id takes a shuffle of all texts, so it is left out where ids are unique.
    numbered = F.lit(0) if total[1] == total[2] else F.row_number().over(order)
    known = known.withColumn("copy", numbered.cast("long"))

    def deal(batches):
        for batch in batches:
            shard = np.searchsorted(bounds, batch.column("doc_id").to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns], ["shard", *batch.schema.names])

    taken = Window.partitionBy("hash")
    repeated = _phrases(known, bounds, window, phrase).withColumn("times", F.count(F.lit(1)).over(taken)).withColumn("any", F.max("more").over(taken))
    places = repeated.where("times > 1 or any").select("doc_id", "place").unionByName(_later_copies(known))
    places = places.mapInArrow(deal, "shard long, doc_id long, place long")
    dealt = known.mapInArrow(deal, "shard long, doc_id long, text string, copy long")
    found = dealt.groupBy("shard").cogroup(places.groupBy("shard")).applyInPandas(
        lambda shard, marks: _search_shard(shard, marks, window, phrase), "key long, doc_id long, place long, n long")
    # Runs come last within a key, so one that happens to share a passage's key doesn't count as earlier.
    earlier = Window.partitionBy("key").orderBy(F.when(F.col("n") > 0, 1).otherwise(0), "doc_id", "place")
    again = found.withColumn("nth", F.row_number().over(earlier)).where("n > 0 or nth > 1")
    again = again.select("doc_id", "place", F.greatest("n", F.lit(1)).alias("n"))
    # Both lists are filled row by row, so their entries belong together.
    cuts = again.groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("sizes"))

    def cut(batches):
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, copy, places, sizes in zip(batch.column("text").to_pylist(), batch.column("copy").to_pylist(), batch.column("places"), batch.column("sizes")):
                found = words(text)
                stays = np.ones(len(found), bool)
                if places.is_valid:
                    start, n = places.values.to_numpy() - (copy << _COPY), sizes.values.to_numpy()
                    mine = (start >= 0) & (start < 1 << _COPY)
                    edges = np.zeros(len(found) + 1, np.int64)
                    np.add.at(edges, start[mine], 1)
                    np.add.at(edges, (start + n + window - 1)[mine], -1)
                    stays = np.cumsum(edges)[:-1] == 0
                kept.append(" ".join(compress(found, stays.tolist())))
                n_words.append(len(found))
                n_removed.append(len(found) - int(stays.sum()))
            arrays = [batch.column("rest"), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["rest", "text", "n_words", "n_removed"])

    schema = texts.select("rest", "text").schema.add("n_words", "long").add("n_removed", "long")
    cleaned = texts.withColumn("copy", numbered.cast("long")).join(cuts, "doc_id", "left").mapInArrow(cut, schema)
    return cleaned.select(*(F.col("rest")[c].alias(c) for c in others), "text", "n_words", "n_removed")
