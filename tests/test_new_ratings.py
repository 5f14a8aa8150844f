"""Recommendations from ratings just posted, and the recall of top lists, against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from fitserve.streaming.folding import posters_recommendations, recommend_to_posters

POSTS = "post_id bigint, user_id bigint, body string, posted_at timestamp, received_at timestamp"


def test_posters_get_lists_from_all_their_ratings(spark, tmp_path):
    rng = np.random.default_rng(4)
    factors = {m: rng.integers(-3, 4, 3) / 4 for m in range(1, 13)}
    factors[9] = factors[8]  # equally good movies go by id
    items = spark.createDataFrame([(m, v.tolist()) for m, v in factors.items()], "id bigint, features array<double>")
    movies = spark.createDataFrame([(m, f"movie {m}") for m in range(2, 15)], "movie_id bigint, title string")
    old = [(1, 2, 4.0), (1, 2, 3.0), (1, 3, 9.0), (5, 4, 5.0)]
    history = spark.createDataFrame(old, "user_id bigint, movie_id bigint, rating double")
    source, store, ckpt = (str(tmp_path / n) for n in ("source", "store", "ckpt"))

    def post(*rows):  # the bodies are made up for this test
        now = dt.datetime(2024, 1, 1)
        spark.createDataFrame([(*r, now, now) for r in rows], POSTS).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(POSTS).parquet(source)
        recommend_to_posters(stream, items, movies, history, store, ckpt, k=4).awaitTermination()

    post((1, 1, "4,5\n5,1.5"), (2, 7, "13,4"), (3, 8, "nothing"))
    post((1, 1, "6,5"), (4, 1, "6,2.5\n6,9"))
    got: dict = {}
    for r in posters_recommendations(spark, store).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id, r.title, r.score))

    rated = [(2, 4.0), (2, 3.0), (4, 5.0), (5, 1.5), (6, 2.5)]
    v, r = np.stack([factors[m] for m, _ in rated]), np.array([x for _, x in rated])
    u = np.linalg.solve(v.T @ v + 0.1 * len(r) * np.eye(3), v.T @ r)
    scored = sorted((-round(float(u @ factors[m]), 6), m) for m in range(7, 13))[:4]
    assert set(got) == {1}  # user 7's only movie has no factors
    assert [x[1] for x in got[1]] == [m for _, m in scored]
    assert [x[3] for x in got[1]] == pytest.approx([-s for s, _ in scored])
    assert got[1][0][2] == f"movie {got[1][0][1]}"
