"""Jobs over the rating history and catalog, each taking `(spark, folder)` of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.operators import catalog, ids, ratings, sketches
from fitserve.plans.outputs import write_json_lines, write_table
from fitserve.plans.store import ModelStore
from fitserve.session import new_run_dir
from fitserve.sources.export import json_object
from fitserve.sources.posts import parse_rating_payloads as parse_payloads
from fitserve.sources.posts import posted_ratings
from fitserve.sources.tables import read_table


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings")


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def validate_ratings(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """History rows training must not use, or whose movie the catalog lacks, with a reason,
    written to a quarantine table."""
    quarantine = quarantine or new_run_dir(spark, "rating-quarantine")
    return write_table(ratings.validate_ratings(_ratings(spark, folder), _movies(spark, folder)), quarantine)


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current rating of each movie."""
    return ratings.latest_ratings(_ratings(spark, folder))


def repeated_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs rated more than once, for data-quality review."""
    return ratings.repeated_ratings(_ratings(spark, folder))


def rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie count and mean of valid ratings."""
    return ratings.rating_stats(_ratings(spark, folder), "movie_id")


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user count and mean of valid ratings."""
    return ratings.rating_stats(_ratings(spark, folder), "user_id")


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rating value occurs."""
    return ratings.rating_distribution(_ratings(spark, folder))


def top_movies_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated movies with titles."""
    return ratings.top_movies_by_count(_ratings(spark, folder), _movies(spark, folder), 10)


def rating_stats_json(history: DataFrame) -> DataFrame:
    """Per-movie `{"count", "mean", "movie_id"}` JSON objects with sorted keys."""
    stats = ratings.rating_stats(history, "movie_id").select(
        "movie_id", F.col("ratings").alias("count"), F.col("mean_rating").alias("mean")
    )
    return stats.select("movie_id", json_object(stats, ["count", "mean", "movie_id"]).alias("json_line"))


def export_rating_stats_json(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per-movie rating counts and means written as a JSON Lines text folder."""
    output = output or new_run_dir(spark, "rating-stats-json")
    return write_json_lines(rating_stats_json(_ratings(spark, folder)), "movie_id", output)


def append_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The history plus the accepted lines of each distinct posted batch."""
    posts = read_table(spark, folder, "rating_posts")
    return ratings.append_ratings(_ratings(spark, folder), posted_ratings(posts))


def movie_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog ids and titles."""
    return catalog.movie_titles(_movies(spark, folder))


def entity_id_map(spark: SparkSession, folder: str, store: ModelStore | None = None, model: str = "movie") -> DataFrame:
    """Dense ids for users and movies, published with the model version they serve."""
    store = store or ModelStore(spark, new_run_dir(spark, "id-map"))
    return store.load_id_map(model, store.save_id_map(model, ids.entity_id_map(_ratings(spark, folder), _movies(spark, folder))))


def parse_rating_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every posted body line, copy by copy, with its values or a failure flag."""
    return parse_payloads(read_table(spark, folder, "rating_posts")).select(
        "post_id", "received_at", "line_no", "user_id", "movie_id", "rating", "valid"
    )


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie from a small sketch per movie."""
    return sketches.approx_distinct_raters(_ratings(spark, folder))


def approx_median_rating_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median rating per movie in one pass."""
    return sketches.approx_median_rating(_ratings(spark, folder))


def approx_top_movies_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding at least 1% of the ratings, with estimated counts, in one pass."""
    return sketches.approx_heavy_movies(_ratings(spark, folder), support=0.01)
