"""Factor models: scoring pairs, attaching titles and the user half-step of ALS.

A factor model is two tables, `users` and `items`, each `id bigint, features array<double>`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitserve.functions.ratings import RATING_SCALE

# Tables of up to so many values, ids or vector entries, are sent whole to every executor.
BROADCAST_VALUES = 16_000_000
# How many tasks share the ratings of one user when they are summed.
_TASKS_PER_USER = 4


@dataclass
class FactorModel:
    users: DataFrame
    items: DataFrame
    version: int | None = None


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays, summed in index order."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def predict_ratings(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Unclipped dot-product scores for (user_id, movie_id) pairs; unknown ids give no row."""
    users = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    items = model.items.select(F.col("id").alias("movie_id"), F.col("features").alias("_v"))
    return (
        pairs.select("user_id", "movie_id")
        .join(users, "user_id")
        .join(items, "movie_id")
        .select("user_id", "movie_id", dot(F.col("_u"), F.col("_v")).alias("score"))
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct (user_id, movie_id) pairs of the history."""
    return ratings.select("user_id", "movie_id").distinct()


def attach_titles(scores: DataFrame, movies: DataFrame) -> DataFrame:
    """Scored pairs with catalog titles; movies missing from the catalog are dropped."""
    return scores.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", "movie_id", "title", "score"
    )


def _solve_batch(gram: pd.Series, rhs: pd.Series, n: pd.Series, reg: float, rank: int) -> pd.Series:
    """Solve (G + reg*n*I) u = b for a batch of users; G is given as its upper triangle."""
    iu = np.triu_indices(rank)
    g = np.stack([np.asarray(v, dtype=np.float64) for v in gram.values])
    b = np.stack([np.asarray(v, dtype=np.float64) for v in rhs.values])
    mats = np.zeros((len(g), rank, rank))
    mats[:, iu[0], iu[1]] = g
    mats[:, iu[1], iu[0]] = g
    mats += (reg * n.to_numpy(dtype=np.float64))[:, None, None] * np.eye(rank)[None, :, :]
    u = np.linalg.solve(mats, b[:, :, None])[:, :, 0]
    return pd.Series(list(u))


def fold_in_users(ratings: DataFrame, items: DataFrame, reg: float = 0.1, rank: int | None = None) -> DataFrame:
    """Each user's vector against fixed item factors: the ridge solution ALS's user step computes.

    The normal equations are summed by a native aggregate (upper triangle of V'V, V'r and n). Ratings
    are dealt out by user first, so that a task keeps the sums of few users and not of everyone. Each
    user's ratings go to several tasks, so one with a huge share of them is never gathered in one. Only
    the small per-user solve runs in NumPy, batched through Arrow.
    """
    size = items.persist().agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("features")).alias("rank")).first()
    rank = size["rank"] if rank is None else rank
    v = F.col("_v")
    rated = ratings.where(F.col("rating").isin(RATING_SCALE)).select("user_id", "movie_id", "rating")
    dealt = ["user_id", F.pmod(F.hash("movie_id"), F.lit(_TASKS_PER_USER))]
    vectors = items.select(F.col("id").alias("movie_id"), F.col("features").alias("_v"))
    if size["rows"] * rank <= BROADCAST_VALUES:
        joined = rated.repartition(*dealt).join(F.broadcast(vectors), "movie_id")
    else:
        joined = rated.join(vectors, "movie_id").repartition(*dealt)
    iu = np.triu_indices(rank)
    gram_terms = [F.sum(v[int(i)] * v[int(j)]).alias(f"_g{i}_{j}") for i, j in zip(*iu)]
    rhs_terms = [F.sum(v[d] * F.col("rating")).alias(f"_b{d}") for d in range(rank)]
    sums = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *gram_terms, *rhs_terms)

    @F.pandas_udf("array<double>")
    def solve(gram: pd.Series, rhs: pd.Series, n: pd.Series) -> pd.Series:
        return _solve_batch(gram, rhs, n, reg, rank)

    gram = F.array(*[F.col(f"_g{i}_{j}") for i, j in zip(*iu)])
    rhs = F.array(*[F.col(f"_b{d}") for d in range(rank)])
    return sums.select("user_id", "n", solve(gram, rhs, F.col("n")).alias("features"))
