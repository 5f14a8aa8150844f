"""Scoring request streams with a fixed published model.

Classification is a stateless projection, so it goes straight to Spark's file sink, which is
exactly-once with its checkpoint. Top-k answers need the ranking kernel (which sizes and
broadcasts the catalog), so they run per micro-batch in `foreachBatch` and write a folder per
batch id with overwrite: a replayed batch replaces its own rows.

`serve_with_latest_model` answers with whichever model version is newest at each batch, reloading
only when the `model_versions` table shows a new one, and stamps every row with the version used.
`classify_with_version_in_force` picks the version by the time of each request instead, so answers
don't depend on how the stream is cut into batches.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitserve.operators.factors import FactorModel
from fitserve.operators.network import Network
from fitserve.operators.recommend import recommend_batch
from fitserve.plans.classifier import ANSWER_SCHEMA, answer_requests
from fitserve.plans.store import ModelStore, path_exists

TOP_SCHEMA = "request_id bigint, rank int, user_id bigint, movie_id bigint, title string, score double"


def classify_request_stream(
    requests: DataFrame, net: Network, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answer classification requests as they arrive; one row per request and sample."""
    writer = (
        answer_requests(net, requests)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def classified(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).parquet(output)


def recommend_request_stream(
    requests: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer top-k requests as they arrive, each exactly as the batch job would."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        answers = recommend_batch(model, movies, batch, ratings)
        # Long answers repeat the same titles.
        answers.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(output, f"batch={batch_id}"))

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def recommended(spark: SparkSession, output: str) -> DataFrame:
    if not path_exists(spark, output):
        return spark.createDataFrame([], TOP_SCHEMA)
    return spark.read.schema(TOP_SCHEMA + ", batch bigint").parquet(output).drop("batch")


def serve_with_latest_model(
    requests: DataFrame,
    load: Callable[[int], object],
    latest: Callable[[], int | None],
    answer: Callable[[object, DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer a request stream with whichever model version is newest when each batch runs.

    Before each micro-batch the newest complete version is looked up; the model is reloaded only
    when it changed. The version used is recorded per batch id before the answers are written, so
    a replayed batch is answered again with the same version, and every row carries
    `model_version`.
    """
    spark = requests.sparkSession
    current: dict[str, object] = {}
    log = os.path.join(output, "_versions")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        used = _version_of_batch(spark, log, batch_id)
        if used is None:
            used = latest()
            if used is None:
                raise RuntimeError("no complete model version to serve")
            spark.createDataFrame([(batch_id, used)], "batch_id bigint, version bigint").coalesce(1).write.mode(
                "append"
            ).parquet(log)
        if current.get("version") != used:
            current["model"] = load(used)
            current["version"] = used
        rows = answer(current["model"], batch).withColumn("model_version", F.lit(used).cast("bigint"))
        rows.write.mode("overwrite").parquet(os.path.join(output, "answers", f"batch={batch_id}"))

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


STAMPED_SCHEMA = ANSWER_SCHEMA + ", version bigint"
PUBLISHED_SCHEMA = "version bigint, created_at timestamp"


def versions_in_force(published: DataFrame, first: dt.datetime, last: dt.datetime) -> list[tuple[dt.datetime | None, int]]:
    """When which version came into force, for requests from `first` to `last`, in order of time.

    In force is the highest version published so far, so a version published after a higher one never
    is. Only steps that matter between the two times are returned; the first has no time.
    """
    before = published.where(F.col("created_at") <= first).agg(F.max("version")).first()[0]
    steps = [] if before is None else [(None, before)]
    for row in published.where((F.col("created_at") > first) & (F.col("created_at") <= last)).orderBy("created_at", F.desc("version")).collect():
        if not steps or row["version"] > steps[-1][1]:
            steps.append((row["created_at"], row["version"]))
    return steps


def classify_with_version_in_force(
    requests: DataFrame, store: ModelStore, name: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answer classification requests, each with the network that was in force when it was made.

    Versions are looked up in `model_versions` for every batch, so new ones are taken up without a
    stop. The versions known to a batch are written down before it is answered, and its answers go
    into a folder of its own; a batch that is run again uses the same versions and replaces its rows.
    Rows carry the version used. Requests from before the first version fail the batch.
    """
    spark = requests.sparkSession
    networks: dict[int, Network] = {}

    def known_versions(batch_id: int) -> DataFrame:
        path = os.path.join(output, "versions", f"batch={batch_id}")
        if not path_exists(spark, os.path.join(path, "_SUCCESS")):
            store.versions(name).select("version", "created_at").coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        times = batch.agg(F.min("requested_at"), F.max("requested_at")).first()
        if times[0] is None:
            return
        steps = versions_in_force(known_versions(batch_id), *times)
        if not steps or steps[0][0] is not None:
            raise RuntimeError(f"no version of {name!r} was in force at {times[0]}")
        for version in set(networks) - {v for _, v in steps}:
            del networks[version]
        answers = []
        for (since, version), (until, _) in zip(steps, [*steps[1:], (None, None)]):
            if version not in networks:
                networks[version] = store.load_classifier(name, version)
            mine = F.lit(True) if since is None else F.col("requested_at") >= since
            mine = mine if until is None else mine & (F.col("requested_at") < until)
            answers.append(answer_requests(networks[version], batch.where(mine)).withColumn("version", F.lit(version).cast("bigint")))
        rows = reduce(DataFrame.unionByName, answers)
        rows.write.mode("overwrite").parquet(os.path.join(output, "answers", f"batch={batch_id}"))

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stamped_answers(spark: SparkSession, output: str) -> DataFrame:
    """All answers of `classify_with_version_in_force`: one row per request and sample, with its version."""
    path = os.path.join(output, "answers")
    if not path_exists(spark, path):
        return spark.createDataFrame([], STAMPED_SCHEMA)
    return spark.read.schema(STAMPED_SCHEMA + ", batch bigint").parquet(path).drop("batch")


def _version_of_batch(spark: SparkSession, log: str, batch_id: int) -> int | None:
    if not path_exists(spark, log):
        return None
    row = spark.read.parquet(log).where(F.col("batch_id") == batch_id).select("version").first()
    return None if row is None else int(row["version"])
