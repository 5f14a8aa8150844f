"""Data-quality and summary jobs over the rating history.

All of these are hash aggregates with map-side partial aggregation, so a movie or user that holds
a large share of all rows is combined inside each task before the shuffle and never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitserve.functions.ratings import RATING_SCALE, on_scale

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is on the star scale; repeats and re-ratings all stay.

    A plain `IN` filter (null never passes) so that it pushes down into the Parquet scan.
    """
    return ratings.where(F.col("rating").isin(RATING_SCALE))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows that training must not use or the catalog cannot explain, with the first failing reason."""
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("rating").isNull(), "null_rating")
        .when(~on_scale(F.col("rating")), "bad_rating")
        .when(F.col("_known").isNull(), "unknown_movie")
        .when(F.col("rated_at").isNull(), "null_time")
    )
    return (
        ratings.select(*RATING_COLUMNS)
        .join(known, "movie_id", "left")
        .select(*RATING_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


VALIDATE_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) THEN 'bad_rating'
            WHEN m.movie_id IS NULL THEN 'unknown_movie'
            WHEN r.rated_at IS NULL THEN 'null_time' END AS reason
FROM movie_ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NULL OR r.rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
   OR m.movie_id IS NULL OR r.rated_at IS NULL
"""


# A null rating time sorts before every real one: 2^58 microseconds is about 9,000 years.
_NO_TIME = -(1 << 58)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: latest `rated_at` (null earliest), then highest.

    Time and rating are packed into one ordered bigint (microseconds * 16 + twice the rating,
    which is 1..10 on the star scale), so the choice is a `max` over a bigint: a hash aggregate
    with map-side partial aggregation rather than a sort of the whole history.
    """
    micros = F.coalesce(F.unix_micros("rated_at"), F.lit(_NO_TIME))
    packed = micros * 16 + (F.col("rating") * 2).cast("bigint")
    best = (
        valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.max(packed).alias("_best"))
    )
    when = F.shiftright(F.col("_best"), 4)
    return best.select(
        "user_id",
        "movie_id",
        (F.col("_best").bitwiseAND(F.lit(15)) / 2.0).alias("rating"),
        F.when(when != F.lit(_NO_TIME), F.timestamp_micros(when)).alias("rated_at"),
    )


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (coalesce(epoch_us(rated_at), -9223372036854775807), rating)) AS rating,
       max(rated_at) AS rated_at
FROM movie_ratings
WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
GROUP BY user_id, movie_id
"""


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """User-movie pairs rated more than once, with how many rows were exact repeats."""
    whole_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        whole_rows.groupBy("user_id", "movie_id")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count_distinct("rating").alias("distinct_ratings"),
            F.count(F.lit(1)).alias("_distinct_rows"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "user_id",
            "movie_id",
            "row_count",
            "distinct_ratings",
            (F.col("row_count") - F.col("_distinct_rows")).alias("exact_repeats"),
        )
    )


REPEATED_RATINGS_SQL = """
WITH whole_rows AS (
  SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
  FROM movie_ratings GROUP BY ALL)
SELECT user_id, movie_id, sum(copies)::BIGINT AS row_count,
       count(DISTINCT rating) AS distinct_ratings,
       (sum(copies) - count(*))::BIGINT AS exact_repeats
FROM whole_rows GROUP BY user_id, movie_id HAVING sum(copies) >= 2
"""


def rating_stats(ratings: DataFrame, by: str = "movie_id") -> DataFrame:
    """Count and mean of the valid ratings per key; repeats and re-ratings count."""
    return (
        valid_ratings(ratings)
        .groupBy(by)
        .agg(F.count("rating").alias("ratings"), F.avg("rating").alias("mean_rating"))
    )


RATING_STATS_SQL = """
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating
FROM movie_ratings WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
GROUP BY movie_id
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating
FROM movie_ratings WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
GROUP BY user_id
"""


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """How often each rating value occurs, marking values off the star scale."""
    return (
        ratings.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("on_scale", on_scale(F.col("rating")))
    )


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS row_count,
       coalesce(rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0), false) AS on_scale
FROM movie_ratings GROUP BY rating
"""


def top_movies_by_count(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated movies by valid rows, ties by movie id, with their catalog titles.

    The per-movie count is a partial aggregate and the top k is a `TakeOrderedAndProject`, so
    only k rows meet the catalog.
    """
    counts = valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    top = counts.orderBy(F.desc("ratings"), "movie_id").limit(k)
    # The window runs over the k rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("ratings"), F.col("movie_id"))))
    return ranked.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        F.col("rank").cast("int"), "movie_id", "ratings", "title"
    )


TOP_MOVIES_BY_COUNT_SQL = """
WITH c AS (
  SELECT movie_id, count(*) AS ratings FROM movie_ratings
  WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) GROUP BY movie_id),
t AS (SELECT *, row_number() OVER (ORDER BY ratings DESC, movie_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, t.movie_id, ratings, m.title
FROM t LEFT JOIN movies m ON t.movie_id = m.movie_id WHERE rank <= 10
"""


def append_ratings(ratings: DataFrame, new: DataFrame) -> DataFrame:
    """The history plus new rows; a pair rated again stays as two rows."""
    return ratings.select(*RATING_COLUMNS).unionByName(new.select(*RATING_COLUMNS))
