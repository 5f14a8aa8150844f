"""Streaming ingest of posted rating batches, and running per-movie statistics on top of it.

Each post id counts once: the first copy to arrive is kept and every later copy (a client retry,
or a reused id) adds nothing, however much later it comes. Each batch stores the ids that it brought
in `<store>/posts`, and drops those that an earlier batch has there. Within a micro-batch the copy with
the earliest `received_at` wins, so the result does not depend on how the stream is cut. Everything is
written by `foreachBatch` into folders named by the batch id with overwrite, so a batch replayed after
a failure replaces its own output and a restart adds no row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitserve.functions.ratings import RATING_SCALE, on_scale
from fitserve.plans.outputs import write_table
from fitserve.plans.store import path_exists
from fitserve.sources.posts import first_copies, parse_rating_payloads

ACCEPTED_COLUMNS = ["post_id", "line_no", "user_id", "movie_id", "rating", "posted_at"]


def new_posts(batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """The first-arriving copy of each post id that no earlier batch had. The ids are stored, and the posts persisted."""
    path = os.path.join(store, "posts")
    posts = first_copies(batch, undated_last=True)
    if path_exists(batch.sparkSession, path):
        stored = batch.sparkSession.read.schema("post_id bigint, batch bigint").parquet(path)
        seen = stored.where(F.col("batch") < batch_id).select(F.col("post_id").alias("_seen"))
        posts = posts.join(seen, F.col("post_id").eqNullSafe(F.col("_seen")), "left_anti")
    posts = posts.persist()
    posts.select("post_id").write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
    return posts


def split_post_lines(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted lines (valid and on the star scale) and rejected lines with their text."""
    parsed = parse_rating_payloads(posts)
    good = F.col("valid") & on_scale(F.col("rating"))
    accepted = parsed.where(good).select(*ACCEPTED_COLUMNS)
    rejected = parsed.where(~good).select("post_id", "line_no", "user_id", F.col("line").alias("text"), "received_at")
    return accepted, rejected


def store_lines(batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Write the accepted lines of a batch's new posts to `<store>/ratings` and the bad ones to `<store>/quarantine`; return the accepted."""
    posts = new_posts(batch, store, batch_id)
    accepted, rejected = split_post_lines(posts)
    stored = write_table(accepted, os.path.join(store, "ratings", f"batch={batch_id}"))
    rejected.write.mode("overwrite").parquet(os.path.join(store, "quarantine", f"batch={batch_id}"))
    posts.unpersist()
    return stored


def ingest_rating_posts(
    posts: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream: accepted ratings to `<store>/ratings`, bad lines to `<store>/quarantine`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store_lines(batch, store, batch_id)

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_ratings(spark: SparkSession, store: str) -> DataFrame:
    """Everything the ingest stream has accepted so far."""
    path = os.path.join(store, "ratings")
    schema = "post_id bigint, line_no int, user_id bigint, movie_id bigint, rating double, posted_at timestamp"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch bigint").parquet(path).select(*ACCEPTED_COLUMNS)


STATS_SCHEMA = "movie_id bigint, ratings bigint, rating_sum double"


def running_movie_stats(
    posts: DataFrame,
    history: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-movie counts and sums of valid ratings, history first, updated by every batch.

    The state table is versioned by batch id: version N is version N-1 merged with batch N's
    per-movie aggregate, so replaying a batch rebuilds the same version. Its size is bounded by
    the number of movies, never by the number of ratings.
    """
    spark = posts.sparkSession
    base_path = os.path.join(store, "state", "v=-1")
    if not path_exists(spark, os.path.join(base_path, "_SUCCESS")):  # an interrupted write is done again
        (
            history.where(F.col("rating").isin(RATING_SCALE))
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
            .write.mode("overwrite")
            .parquet(base_path)
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        previous = latest_state_version(spark, store, before=batch_id)
        old = spark.read.schema(STATS_SCHEMA).parquet(os.path.join(store, "state", f"v={previous}"))
        fresh = new_posts(batch, store, batch_id)
        accepted, _ = split_post_lines(fresh)
        delta = accepted.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")
        )
        merged = old.unionByName(delta).groupBy("movie_id").agg(
            F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum")
        )
        merged.write.mode("overwrite").parquet(os.path.join(store, "state", f"v={batch_id}"))
        fresh.unpersist()

    writer = posts.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_state_version(spark: SparkSession, store: str, before: int | None = None) -> int:
    """The newest complete state version (below `before` when given); -1 is the history base."""
    root = os.path.join(store, "state")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if before is None or v < before:
                versions.append(v)
    return max(versions) if versions else -1


def movie_stats(spark: SparkSession, store: str) -> DataFrame:
    """The current per-movie state: movie_id, ratings, mean_rating."""
    version = latest_state_version(spark, store)
    state = spark.read.schema(STATS_SCHEMA).parquet(os.path.join(store, "state", f"v={version}"))
    return state.select("movie_id", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))
