"""Recommending from ratings just posted, without training the model again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitserve.operators.factors import FactorModel, fold_in_users
from fitserve.operators.recommend import recommend_batch
from fitserve.plans.store import path_exists
from fitserve.streaming.posts import ingested_ratings, store_lines

_ANSWERS = "user_id bigint, rank int, movie_id bigint, title string, score double"


def recommend_to_posters(
    posts: DataFrame,
    items: DataFrame,
    movies: DataFrame,
    history: DataFrame,
    store: str,
    checkpoint: str,
    k: int = 10,
    reg: float = 0.1,
    available_now: bool = True,
) -> StreamingQuery:
    """Store posted ratings, and after each batch answer its users with their `k` best unrated movies.

    A user's factors are solved from all ratings received so far, in `history` and in posts, against
    the fixed factors `items`. Scores are rounded to 6 decimals before they are ranked, so movies
    that are equally good keep the order of their ids. A replayed batch replaces its own output.
    """
    spark = posts.sparkSession
    rated = history.select("user_id", "movie_id", "rating")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        users = store_lines(batch, store, batch_id).select("user_id").distinct()
        known = rated.unionByName(ingested_ratings(spark, store).select(*rated.columns)).join(users, "user_id", "left_semi").persist()
        folded = fold_in_users(known, items, reg).select(F.col("user_id").alias("id"), "features")
        requests = users.select(F.col("user_id").alias("request_id"), "user_id", F.lit(k).alias("k"))
        answers = recommend_batch(FactorModel(folded, items), movies, requests, known, decimals=6)
        answers.drop("request_id").write.mode("overwrite").parquet(os.path.join(store, "answers", f"batch={batch_id}"))
        known.unpersist()

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def posters_recommendations(spark: SparkSession, store: str) -> DataFrame:
    """Each user's newest answer: user_id, rank, movie_id, title, score."""
    if not path_exists(spark, os.path.join(store, "answers")):
        return spark.createDataFrame([], _ANSWERS)
    answers = spark.read.schema(_ANSWERS + ", batch bigint").parquet(os.path.join(store, "answers"))
    posted = spark.read.schema("user_id bigint, batch bigint").parquet(os.path.join(store, "ratings"))
    newest = posted.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return answers.join(newest, ["user_id", "batch"], "left_semi").select("user_id", "rank", "movie_id", "title", "score")
