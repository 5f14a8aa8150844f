from __future__ import annotations

import json
import os

import pytest

from fitserve.operators import  ratings
from fitserve.plans import history

from .conftest import duck_for
from .helpers import assert_same

SCALES = ["sf0.01", "odd"]

ORACLES = [
    (history.validate_ratings, ratings.VALIDATE_RATINGS_SQL),
    (history.latest_ratings, ratings.LATEST_RATINGS_SQL),
    (history.repeated_ratings, ratings.REPEATED_RATINGS_SQL),
    (history.rating_stats, ratings.RATING_STATS_SQL),
    (history.user_rating_stats, ratings.USER_RATING_STATS_SQL),
    (history.rating_distribution, ratings.RATING_DISTRIBUTION_SQL),
    (history.top_movies_by_count, ratings.TOP_MOVIES_BY_COUNT_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, scale, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck_for(folder), sql)


RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"


def test_stats_example(spark):
    df = spark.createDataFrame(
        [(1, 7, 4.0, None), (2, 7, 5.0, None), (3, 7, 3.0, None), (3, 7, 10.0, None), (4, 7, None, None)],
        RATINGS_SCHEMA,
    )
    row = ratings.rating_stats(df).collect()
    assert [(r.movie_id, r.ratings, r.mean_rating) for r in row] == [(7, 3, 4.0)]


def test_latest_prefers_time_then_rating(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    df = spark.createDataFrame(
        [(1, 1, 2.0, t2), (1, 1, 5.0, t1), (1, 1, 4.5, None), (2, 1, 3.0, t1), (2, 1, 3.5, t1), (3, 1, 1.0, None)],
        RATINGS_SCHEMA,
    )
    got = {r.user_id: r.rating for r in ratings.latest_ratings(df).collect()}
    assert got == {1: 2.0, 2: 3.5, 3: 1.0}


def test_rating_stats_json_sorted_keys(spark, sf001):
    out = history.export_rating_stats_json(spark, sf001)
    stats = {r.movie_id: (r.ratings, r.mean_rating) for r in history.rating_stats(spark, sf001).collect()}
    rows = out.collect()
    assert len(rows) == len(stats)
    for r in rows[:50]:
        obj = json.loads(r.json_line)
        assert list(obj) == ["count", "mean", "movie_id"]
        assert obj["movie_id"] == r.movie_id
        assert obj["count"] == stats[r.movie_id][0]
        assert abs(obj["mean"] - stats[r.movie_id][1]) <= 1e-9 * abs(stats[r.movie_id][1])
