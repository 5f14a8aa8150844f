"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Vectors get one more component so that all have the same length; then the largest inner product is
the smallest Euclidean distance. Each shard of vectors is projected on a few random directions, and
each projection is kept as a sorted array. A query opens a window around its own projection in every
array and widens all windows together, step by step; vectors that lie in enough windows at once are
compared with the query exactly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_id long, vec_id long, score double"


class CollisionIndex:
    """Sorted projections of one shard's distinct vectors.

    `ids` and `vectors` are the shard's rows in ascending order of id. Equal vectors are indexed
    once; of their ids, the smallest `keep` can be in a result and the others can't.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int, directions: int, share: float, seed: int):
        distinct, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(group.ravel(), kind="stable")
        starts = np.searchsorted(group.ravel()[order], np.arange(len(distinct) + 1))
        self.members = [ids[order[a : min(b, a + keep)]] for a, b in zip(starts[:-1], starts[1:])]
        self.vectors, self.needed = distinct.astype(np.float64), math.ceil(share * directions)
        scaled = self.vectors / np.abs(self.vectors).max()  # so that no square is too large or small for a double
        squares = (scaled**2).sum(axis=1)
        lifted = np.column_stack([scaled, np.sqrt(squares.max() - squares)]) / math.sqrt(squares.max())
        self.directions = np.random.default_rng(seed).standard_normal((lifted.shape[1], directions))
        projected = (lifted @ self.directions).T
        order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.places = np.empty(order.shape, np.min_scalar_type(order.shape[1]))  # where each vector stands in each array
        np.put_along_axis(self.places, order, np.arange(order.shape[1]).astype(self.places.dtype)[None], axis=1)

    def _windows(self, centres: np.ndarray, width: float) -> np.ndarray:
        """Where each query's window begins and ends in each array: direction, end, query."""
        ends = [row.searchsorted((c - width, c + width)) for row, c in zip(self.sorted, centres)]
        return np.array(ends, self.places.dtype)

    def search(self, queries: np.ndarray, k: int, enough: int, width: float, growth: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the ids and inner products of the vectors found nearest; at least `k` ids if there are as many."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        centres = ((scaled / np.linalg.norm(scaled, axis=1, keepdims=True)) @ self.directions[:-1]).T
        count = np.min_scalar_type(len(self.places))
        opened = []  # all queries' windows, step by step, as far as any query needed them
        for i, query in enumerate(queries):
            for step in itertools.count():
                if step == len(opened):
                    opened.append(self._windows(centres, width * growth**step))
                low, high = opened[step][:, 0, i, None], opened[step][:, 1, i, None]
                inside = self.places - low < high - low  # below `low` wraps around
                near = np.nonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=count) >= self.needed)[0]
                if len(near) >= min(enough, len(self.vectors)):
                    break
            scores = np.einsum("ij,j->i", self.vectors[near], query)
            if k < len(near):  # k distinct vectors have k ids at least
                best = scores >= np.partition(scores, -k)[-k]
                near, scores = near[best], scores[best]
            members = [self.members[j] for j in near]
            yield np.concatenate(members), np.repeat(scores, [len(m) for m in members])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of rows that can be compared: no null, no component that is null or not finite, not all zero."""
    wide = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return wide.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    directions: int = 64,
    share: float = 0.6,
    candidates: float = 0.3,
    width: float = 1.1,
    growth: float = 1.1,
    shard_rows: int = 8192,
    query_rows: int = 8192,
    seed: int = 11,
) -> DataFrame:
    """For each query, the `k` vectors with the largest inner product that the search finds.

    `vectors` and `queries` have vec_id and embedding; a query's own vec_id is no candidate. Rows:
    query_id, rank (from 1), vec_id, score (the inner product in double precision); equal scores
    go to the smaller vec_id. Windows widen until `candidates` of a shard's distinct vectors (and
    15 * `k` at least) lie in `share` of the `directions` windows. Null, zero and non-finite vectors
    take no part, and vectors are only compared with queries of the same length. A repeated vec_id
    is one candidate, or query, for each of its rows.

    Vectors and queries are dealt to shards and blocks of about `shard_rows` and `query_rows`; a task
    searches one shard for one block, and only its best `k` per query are shuffled on.
    """
    points, asked = usable_vectors(vectors), usable_vectors(queries)
    shards = max(1, math.ceil(points.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / query_rows))
    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    size = F.size("embedding").alias("size")
    dealt = points.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), numbers(blocks).alias("block"), "vec_id", "embedding")
    posed = asked.select(size, numbers(shards).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding")

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("vec_id", kind="stable")
        index = CollisionIndex(shard["vec_id"].to_numpy(), np.stack(shard["embedding"]), k + 1, directions, share, seed)
        enough = max(15 * k, math.ceil(candidates * len(index.vectors)))
        asked, which = np.unique(np.stack(block["embedding"]), axis=0, return_inverse=True)
        found = list(index.search(asked, k + 1, enough, width, growth))
        out = []
        for query_id, i in zip(block["vec_id"], which.ravel()):
            ids, scores = found[i]
            ids, scores = ids[ids != query_id], scores[ids != query_id]
            best = np.lexsort((ids, -scores))[:k]
            out.append((np.full(len(best), query_id), ids[best], scores[best]))
        return pd.DataFrame({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*out))})

    keys = ["size", "shard", "block"]
    found = dealt.groupBy(keys).cogroup(posed.groupBy(keys)).applyInPandas(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
