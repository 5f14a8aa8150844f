"""One-pass, bounded-memory summaries of the rating history.

* Distinct raters per movie: a HyperLogLog sketch per movie (`hll_sketch_agg`), a few KB each
  at most however many ratings the movie has.
* Median rating per movie: `percentile_approx`, a quantile summary of bounded size per movie.
* Heavily rated movies: mergeable Misra-Gries summaries. Each task folds its Arrow batches into at
  most `counters` (movie, count) pairs; the per-task summaries are summed per movie. Every count
  is underestimated by at most N / (counters + 1), so with 2000 counters a movie holding 1% of
  the rows is always found and its count is within 0.05% of N.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitserve.session import new_run_dir

HLL_LG_K = 12
MEDIAN_ACCURACY = 1000
HEAVY_COUNTERS = 2000


def approx_distinct_raters(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct users per movie: movie_id, raters."""
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("raters")
    )


def approx_median_rating(ratings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median of the non-null ratings per movie: movie_id, median_rating."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))
    )


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    """Keep at most `counters` entries: subtract the (counters+1)-th largest count from all."""
    if len(counts) <= counters:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - counters - 1)[len(counts) - counters - 1]
    kept = counts - cut
    return kept[kept > 0]


def _misra_gries(batches, counters: int):
    summary = pd.Series(dtype=np.int64)
    n = 0
    for pdf in batches:
        if not len(pdf):
            continue
        n += len(pdf)
        batch = pdf["movie_id"].value_counts()
        summary = _prune(summary.add(batch, fill_value=0).astype(np.int64), counters)
    out = pd.DataFrame(
        {
            "movie_id": pd.array(summary.index.to_numpy(dtype=np.int64), dtype="Int64"),
            "count": summary.to_numpy(dtype=np.int64),
            "rows": np.full(len(summary), n, dtype=np.int64),
        }
    )
    # Every task reports its row count, on a row without a movie when nothing survived.
    if len(out) == 0 and n:
        out = pd.DataFrame({"movie_id": pd.array([None], dtype="Int64"), "count": [0], "rows": [n]})
    yield out


def approx_heavy_movies(
    ratings: DataFrame, support: float = 0.01, counters: int = HEAVY_COUNTERS, workdir: str | None = None
) -> DataFrame:
    """Movies with at least `support` of the non-null ratings, and their estimated counts.

    Reports every movie whose estimate reaches `support - 1/(counters+1)` of N, which includes
    every true heavy hitter and, with 2000 counters, no movie below 0.9 of the support. The
    per-task summaries (at most `counters` rows each) are written once to `workdir` (a fresh
    folder under the shared folder by default), so the ratings are read in a single pass.
    """
    spark = ratings.sparkSession
    workdir = workdir or new_run_dir(spark, "heavy-movies")
    schema = "movie_id long, count long, rows long"
    (
        ratings.where(F.col("rating").isNotNull())
        .select("movie_id")
        .mapInPandas(lambda it: _misra_gries(it, counters), schema)
        .withColumn("_task", F.spark_partition_id())
        .write.mode("overwrite")
        .parquet(workdir)
    )
    summaries = spark.read.schema(schema + ", _task int").parquet(workdir)
    total = summaries.groupBy("_task").agg(F.max("rows").alias("rows")).agg(F.sum("rows")).first()[0] or 0
    threshold = total * (support - 1.0 / (counters + 1))
    return (
        summaries.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.sum("count").alias("est_ratings"))
        .where(F.col("est_ratings") >= F.lit(threshold))
    )
