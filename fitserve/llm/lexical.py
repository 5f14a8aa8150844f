"""Ranked lexical search: the documents that match each query best, found exactly with ball trees.

A document is a sparse vector of its terms' saturated frequencies, a query one of its terms' weights,
and a score is their inner product. Each task keeps shards of documents in ball trees. A ball's
centroid and radius, as a whole and along each term, bound the score of every document in it. So
balls are opened best first, and those that can't reach a query's best documents so far are never
looked into. Bounds are rounded up,
and documents are scored in whole numbers, so the result is that of a full scan.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir

# Bytes of UTF-8 as terms hold them: ASCII letters in lower case, digits, and every byte of other characters.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_LEAF = 32


def terms(text: str) -> list[bytes]:
    """The terms of a text in order: what lies between ASCII characters that are no letters or digits."""
    return text.encode().translate(_TERM_BYTES).split()


class Queries(NamedTuple):
    """Queries as rows over the terms that occur in any of them."""

    ids: list[int]
    terms: list[list[int]]  # numbers of each query's terms, each once
    weights: list[np.ndarray]  # weight of each times how often the query has it


class Shard:
    """A ball tree over documents, given as one after another's term numbers and frequencies."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, numbers: np.ndarray, values: np.ndarray, size: int):
        sizes = np.diff(ends, prepend=0)
        rows = np.repeat(np.arange(len(ids)), sizes)
        # Splits may fall anywhere, so they follow random projections, which are narrower than the vectors.
        signs = np.random.default_rng(3).choice(np.array([-1.0, 1.0]), (size, 16))
        places = np.zeros((len(ids), 16))
        for k in range(16):
            places[:, k] = np.bincount(rows, values * signs[numbers, k], len(ids))
        self.balls: list[tuple[int, int]] = []  # the range of documents in each ball
        self.inner: list[int] = []  # the number of the first of its two halves, or 0
        order = self._split(places)
        starts = ends - sizes
        at = np.repeat(starts[order] - np.append(0, np.cumsum(sizes[order])[:-1]), sizes[order]) + np.arange(len(numbers))
        self.ids, self.numbers, self.values = ids[order], numbers[at], values[at]
        self.ends = np.append(0, np.cumsum(sizes[order]))
        self._measure(size)

    def _split(self, places: np.ndarray) -> np.ndarray:
        """Halve the documents again and again where they spread most; related documents come to lie side by side."""
        order, todo = np.arange(len(places)), [0]
        self.balls.append((0, len(places)))
        self.inner.append(0)
        while todo:
            ball = todo.pop()
            a, b = self.balls[ball]
            if b - a <= _LEAF:
                continue
            mine = places[order[a:b]]
            axis = mine.var(axis=0).argmax()
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(mine[:, axis], middle)]
            self.inner[ball] = len(self.balls)
            todo += (len(self.balls), len(self.balls) + 1)
            self.balls += ((a, a + middle), (a + middle, b))
            self.inner += (0, 0)
        return order

    def _measure(self, size: int) -> None:
        """Centroids and radii of all balls, and how far each reaches along every term."""
        self.centroids, self.radii = np.zeros((len(self.balls), size), np.float32), np.zeros(len(self.balls))
        self.reach = np.zeros((len(self.balls), size), np.float32)  # holds values up to 1,000,000 exactly
        squares = np.add.reduceat(self.values.astype(float) ** 2, self.ends[:-1])
        for ball in range(len(self.balls) - 1, -1, -1):
            (a, b), half = self.balls[ball], self.inner[ball]
            start, stop = self.ends[a], self.ends[b]
            numbers, values = self.numbers[start:stop], self.values[start:stop]
            if half:
                np.maximum(self.reach[half], self.reach[half + 1], out=self.reach[ball])
            else:
                np.maximum.at(self.reach[ball], numbers, values.astype(np.float32))
            centre = (np.bincount(numbers, values, size) / (b - a)).astype(np.float32)
            along = np.add.reduceat(values * centre[numbers].astype(float), self.ends[a:b] - start)
            length = np.square(centre, dtype=float).sum()
            self.centroids[ball] = centre
            self.radii[ball] = math.sqrt(max(0.0, (squares[a:b] - 2 * along + length).max()) + 1e-9 * (squares[a:b].max() + length))

    def search(self, queries: Queries, best: list[list[tuple[int, int]]], k: int) -> int:
        """Add this shard's documents to the `best` lists, heaps of (score, -id); returns how many were scored."""
        scored = 0
        for query, (numbers, weights) in enumerate(zip(queries.terms, queries.weights)):
            if not numbers:
                continue
            exact = weights.astype(float)
            around = self.centroids[:, numbers] @ exact + np.linalg.norm(exact) * self.radii
            # Rounded up by more than the arithmetic can lose.
            bounds = np.minimum(around, self.reach[:, numbers] @ exact) * (1 + 1e-6) + 1
            full = np.zeros(self.centroids.shape[1], np.int64)
            full[numbers] = weights
            heap, top = [(-bounds[0], 0)], best[query]
            while heap:
                bound, ball = heapq.heappop(heap)
                if len(top) == k and -bound < top[0][0]:
                    break
                half = self.inner[ball]
                if half:
                    heapq.heappush(heap, (-bounds[half], half))
                    heapq.heappush(heap, (-bounds[half + 1], half + 1))
                    continue
                a, b = self.balls[ball]
                start, stop = self.ends[a], self.ends[b]
                scores = np.add.reduceat(full[self.numbers[start:stop]] * self.values[start:stop], self.ends[a:b] - start)
                scored += b - a
                for i in np.nonzero(scores >= (top[0][0] if len(top) == k else 1))[0].tolist():
                    item = (int(scores[i]), -int(self.ids[a + i]))
                    if len(top) < k:
                        heapq.heappush(top, item)
                    elif item > top[0]:
                        heapq.heapreplace(top, item)
        return scored


def _count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text), and number and frequency of each term in `vocabulary`; texts without terms are left out."""

    def run(batches):
        for batch in batches:
            ids, sizes, ends, numbers, times = [], [], [0], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = terms(text or "")
                if not found:
                    continue
                counts = Counter(found)
                known = vocabulary.keys() & counts.keys()
                ids.append(doc_id)
                sizes.append(len(found))
                numbers += map(vocabulary.__getitem__, known)
                times += map(counts.__getitem__, known)
                ends.append(len(numbers))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (numbers, times))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "numbers", "times"])

    given = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return given.mapInArrow(run, "doc_id long, n long, numbers array<int>, times array<int>")


def _best_of_tasks(counted: DataFrame, queries: Queries, size: int, documents: int, all_terms: int, k: int, shard_rows: int) -> DataFrame:
    """item_id, doc_id and score of the `k` best documents of each query in every task."""

    def run(batches):
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        parts, rows = [], 0

        def search() -> None:
            ids, n, sizes, numbers, times = (np.concatenate(x) for x in zip(*parts))
            m = np.repeat(25 + 75 * n * documents // all_terms, sizes)
            values = 1_000_000_000 * times // (1000 * times + 8 * m)
            Shard(ids, np.cumsum(sizes), numbers, values, size).search(queries, best, k)
            parts.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, shard_rows):
                part = batch.slice(at, shard_rows)
                ids, n = (part.column(c).to_numpy() for c in ("doc_id", "n"))
                sizes = np.diff(part.column("numbers").offsets.to_numpy())
                some = sizes > 0  # documents without any of the terms can't be found
                numbers, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("numbers", "times"))
                if some.any():
                    parts.append((ids[some], n[some], sizes[some], numbers, times))
                    rows += int(some.sum())
                if rows >= shard_rows:
                    search()
                    rows = 0
        if parts:
            search()
        found = [(item, -doc, score) for item, top in zip(queries.ids, best) for score, doc in top]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], []))], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, shard_rows: int = 4096, block_bytes: int = 1 << 18) -> DataFrame:
    """The `k` documents with the highest score above 0 for each item: item_id, rank (from 1), doc_id, score.

    `documents` has doc_id and text, `items` item_id and text. Terms are runs of ASCII letters,
    digits and all other characters beyond ASCII; only A-Z count as a-z. A term weighs more the fewer
    documents have it, and counts less for each repetition and in longer documents. Equal scores go
    to the smaller doc_id. Null texts have no terms; rows without an id take no part; a repeated
    doc_id is one document for each of its rows; of rows that share an item_id the one with the
    smallest text counts.

    Items are worked through in blocks of about `block_bytes` of text, so what is sent to the tasks
    is bounded, and each block reads all documents. A task holds `shard_rows` documents at a time.
    """
    spark = documents.sparkSession
    asked = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    blocks = max(1, math.ceil((asked.select(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found.append(write_table(_rank_block(documents, part, k, shard_rows), new_run_dir(spark, "best-documents")))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _rank_block(documents: DataFrame, items: list, k: int, shard_rows: int) -> DataFrame:
    """The best documents of each task for a block of items."""
    asked = {row["item_id"]: Counter(terms(row["text"] or "")) for row in items}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    counted = write_table(_count_terms(documents, vocabulary), new_run_dir(documents.sparkSession, "term-counts"))
    n_documents, all_terms = counted.select(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = {row[0]: row[1] for row in counted.select(F.explode("numbers").alias("number")).groupBy("number").count().collect()}
    weight = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * having.get(i, 0) + 1))) for i in range(len(vocabulary))]
    numbers = [[vocabulary[t] for t in counts] for counts in asked.values()]
    weights = [np.array([weight[vocabulary[t]] * n for t, n in counts.items()], np.int64) for counts in asked.values()]
    return _best_of_tasks(counted, Queries(list(asked), numbers, weights), max(1, len(vocabulary)), n_documents, max(1, all_terms), k, shard_rows)
