from __future__ import annotations

import datetime as dt
import os
import threading

import numpy as np
from pyspark.sql import functions as F

from fitserve.operators import sketches
from fitserve.sources.tables import read_table
from fitserve.streaming import commands as command_stream
from fitserve.streaming import posts as post_stream

POSTS_SCHEMA = "post_id bigint, user_id bigint, body string, posted_at timestamp, received_at timestamp"


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_keeps_first_copies_without_a_call_per_post(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)

    def at(seconds):
        return t0 + dt.timedelta(seconds=seconds)

    # Made-up posts. Post 1 has two copies in one file, post 2 one without an arrival time, and one post has no id.
    first = [(1, 10, "5,1.0", t0, at(9)), (1, 10, "5,2.0", t0, at(3)), (2, 11, "6,1.0", t0, None), (2, 11, "6,2.0", t0, at(5)), (None, 12, "7,1.0", t0, t0)]
    second = [(None, 12, "7,3.0", t0, t0), (1, 10, "5,3.0", t0, t0), (3, 13, "8,1.0", t0, t0)]
    source, store, ckpt = (str(tmp_path / n) for n in ("source", "store", "ckpt"))
    for rows in (first, second):
        _drop(spark, rows, POSTS_SCHEMA, source)
        query = post_stream.ingest_rating_posts(_stream(spark, POSTS_SCHEMA, source), store, ckpt)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    expected = {(1, 5, 2.0), (2, 6, 2.0), (None, 7, 1.0), (3, 8, 1.0)}

    def got():
        return {(r.post_id, r.movie_id, r.rating) for r in post_stream.ingested_ratings(spark, store).collect()}

    assert got() == expected
    # A batch that is replayed replaces its own output.
    post_stream.store_lines(spark.createDataFrame(second, POSTS_SCHEMA), store, 1)
    assert got() == expected


def test_command_stream_builds_and_stops(spark, tmp_path):
    schema = "seq bigint, channel string, data string"
    built = []
    builders = {"a": lambda v: built.append(("a", v)), "z": lambda v: built.append(("z", v))}
    source, state, ckpt = (str(tmp_path / n) for n in ("source", "state", "ckpt"))
    first = [(1, "a", "BUILD_MODEL"), (2, "b", "KILL"), (3, "a", "hello"), (4, "a", "BUILD_MODEL"), (5, "A", "BUILD_MODEL")]
    second = [(6, "a", "KILL"), (7, "a", "BUILD_MODEL"), (8, "z", " BUILD_MODEL"), (9, "z", "BUILD_MODEL")]
    _drop(spark, first, schema, source)
    command_stream.retrain_on_commands(_stream(spark, schema, source), builders, state, ckpt).awaitTermination()
    _drop(spark, second, schema, source)
    command_stream.retrain_on_commands(_stream(spark, schema, source), builders, state, ckpt).awaitTermination()
    versions = sorted((r.channel, r.version) for r in command_stream.CommandState(spark, state).builds().collect())
    assert versions == [("a", 0), ("a", 1), ("a", 4), ("z", 0), ("z", 9)]
    assert sorted(built) == versions
    # After the restart nothing was built twice, and channel a stays stopped.
    assert "a" in command_stream.CommandState(spark, state).stopped()


def test_channels_build_at_the_same_time(spark, tmp_path):
    schema = "seq bigint, channel string, data string"
    source, state, ckpt = (str(tmp_path / n) for n in ("source", "state", "ckpt"))
    _drop(spark, [(1, "a", "BUILD_MODEL"), (2, "z", "BUILD_MODEL"), (3, "a", "KILL"), (4, "z", "BUILD_MODEL"), (5, "a", "BUILD_MODEL")], schema, source)
    # The first two builds of each channel wait for the other channel's, so they only end side by side.
    both = threading.Barrier(2, timeout=60)
    builders = {c: (lambda v: both.wait() if v < 3 else None) for c in ("a", "z")}
    command_stream.retrain_on_commands(_stream(spark, schema, source), builders, state, ckpt).awaitTermination()
    versions = sorted((r.channel, r.version) for r in command_stream.CommandState(spark, state).builds().collect())
    assert versions == [("a", 0), ("a", 1), ("z", 0), ("z", 2), ("z", 4)]


def test_sketches_within_bounds(spark, sf001):
    ratings = read_table(spark, sf001, "movie_ratings")
    exact = {r.movie_id: r.n for r in ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.movie_id: r.raters for r in sketches.approx_distinct_raters(ratings).collect()}
    errs = np.array([abs(est[m] - n) / n for m, n in exact.items()])
    assert (errs <= 0.05).mean() >= 0.95 and errs.max() <= 0.15 and min(est.values()) >= 1

    med = {r.movie_id: r.median_rating for r in sketches.approx_median_rating(ratings).collect()}
    pdf = ratings.where("rating IS NOT NULL").select("movie_id", "rating").toPandas()
    for m, grp in pdf.groupby("movie_id"):
        vals = np.sort(grp.rating.to_numpy())
        n = len(vals)
        lo, hi = max(1, int(np.floor(0.49 * n))), min(n, int(np.ceil(0.51 * n)))
        assert vals[lo - 1] <= med[m] <= vals[hi - 1]

    heavy = {r.movie_id: r.est_ratings for r in sketches.approx_heavy_movies(ratings).collect()}
    total = len(pdf)
    counts = pdf.movie_id.value_counts()
    for m, c in counts.items():
        if c >= 0.01 * total:
            assert m in heavy
        if c < 0.009 * total:
            assert m not in heavy
    for m, e in heavy.items():
        assert abs(e - counts[m]) <= 0.001 * total
