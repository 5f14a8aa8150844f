"""Reports on model builds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve.sources.tables import read_table


def publishing_attempts(builds: DataFrame) -> DataFrame:
    """The attempt that published each version of each model: model, version, build_id, started_at, built_at.

    The attempt that finished first published a version; interrupted attempts and later replays
    don't count.
    """
    attempt = F.struct(F.col("finished_at").alias("built_at"), "build_id", "started_at")
    first = builds.where("finished_at IS NOT NULL").groupBy("model", "version").agg(F.min(attempt).alias("a"))
    return first.select("model", "version", "a.build_id", "a.started_at", "a.built_at")


def published_versions(builds: DataFrame, inputs: DataFrame) -> DataFrame:
    """Each published version of each model: model, version, started_at, built_at, training_rows.

    Only the attempts that published are joined with their inputs' row counts.
    """
    rows = inputs.groupBy("build_id").agg(F.sum("training_rows").alias("training_rows"))
    found = publishing_attempts(builds).join(rows, "build_id", "left")
    return found.select("model", "version", "started_at", "built_at", F.coalesce("training_rows", F.lit(0)).cast("long").alias("training_rows"))


def model_versions_report(spark: SparkSession, folder: str) -> DataFrame:
    """The published versions of every model with their build times and training row counts."""
    return published_versions(read_table(spark, folder, "model_builds"), read_table(spark, folder, "build_inputs"))


MODEL_VERSIONS_REPORT_SQL = """
WITH first AS (
  SELECT *, row_number() OVER (PARTITION BY model, version ORDER BY finished_at, build_id) AS nth
  FROM model_builds WHERE finished_at IS NOT NULL)
SELECT model, version, started_at, finished_at AS built_at,
       CAST(coalesce((SELECT sum(i.training_rows) FROM build_inputs i WHERE i.build_id = first.build_id), 0) AS BIGINT) AS training_rows
FROM first WHERE nth = 1
"""


def answered_requests(attempts: DataFrame, requests: DataFrame) -> DataFrame:
    """How many requests each version answered, and the first and last of them.

    `requests` has model and requested_at. A request is answered by the highest version of its model
    that was published by then; earlier requests are left out. Versions that never came into force
    have no row. Each stretch of time in which a version was in force is cut into hours, so that
    requests meet the few versions of their hour by an ordinary join; the cut is a window over one
    model's versions, of which there are no more than builds.
    """
    in_force = F.max("version").over(Window.partitionBy("model").orderBy("built_at"))
    stretches = attempts.select("model", in_force.alias("version"), "built_at").groupBy("model", "version").agg(F.min("built_at").alias("since"))
    until = F.lead("since").over(Window.partitionBy("model").orderBy("since"))
    asked = requests.groupBy("model").agg(F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
    start, end = _hour(F.greatest("since", "first")), _hour(F.least("until", "last"))
    hours = (
        stretches.withColumn("until", until)
        .join(asked, "model")
        .where("since <= last AND (until IS NULL OR until > first)")
        .select("model", "version", "since", "until", F.explode(F.sequence(start, end)).alias("hour"))
    )
    return (
        requests.withColumn("hour", _hour(F.col("requested_at")))
        .join(hours, ["model", "hour"])
        .where("requested_at >= since AND (until IS NULL OR requested_at < until)")
        .groupBy("model", "version")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_request"), F.max("requested_at").alias("last_request"))
    )


def _hour(time: Column) -> Column:
    """Hours since 1970."""
    return F.floor(F.unix_micros(time) / 3_600_000_000)


def source_use(builds: DataFrame, inputs: DataFrame, requests: DataFrame) -> DataFrame:
    """For every model and training source: how many published versions trained on it, and how many
    requests these versions answered, with the first and last of them (null if none)."""
    attempts = publishing_attempts(builds)
    used = inputs.where("training_rows > 0").select("build_id", "source").distinct()
    trained = attempts.join(used, "build_id").select("model", "version", "source")
    return (
        trained.join(answered_requests(attempts, requests), ["model", "version"], "left")
        .groupBy("model", "source")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
            F.min("first_request").alias("first_request"),
            F.max("last_request").alias("last_request"),
        )
    )


def trace_training_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a bad training source has touched: the versions trained on it and the requests they answered."""
    top = read_table(spark, folder, "top_requests").select(F.lit("movie").alias("model"), "requested_at")
    features = read_table(spark, folder, "feature_requests").select(F.lit("iris").alias("model"), "requested_at")
    return source_use(read_table(spark, folder, "model_builds"), read_table(spark, folder, "build_inputs"), top.unionAll(features))


TRACE_TRAINING_SOURCES_SQL = """
WITH first AS (
  SELECT *, row_number() OVER (PARTITION BY model, version ORDER BY finished_at, build_id) AS nth
  FROM model_builds WHERE finished_at IS NOT NULL),
attempts AS (SELECT * FROM first WHERE nth = 1),
asked AS (SELECT row_number() OVER () AS n, * FROM (
  SELECT 'movie' AS model, requested_at FROM top_requests
  UNION ALL SELECT 'iris', requested_at FROM feature_requests)),
answered AS (
  SELECT a.n, a.model, a.requested_at, max(v.version) AS version
  FROM asked a JOIN attempts v ON v.model = a.model AND v.finished_at <= a.requested_at GROUP BY ALL),
per_version AS (
  SELECT model, version, count(*) AS requests, min(requested_at) AS first_request, max(requested_at) AS last_request
  FROM answered GROUP BY ALL),
trained AS (
  SELECT DISTINCT v.model, v.version, i.source
  FROM attempts v JOIN build_inputs i ON i.build_id = v.build_id AND i.training_rows > 0)
SELECT t.model, t.source, count(*) AS versions, CAST(coalesce(sum(p.requests), 0) AS BIGINT) AS requests,
       min(first_request) AS first_request, max(last_request) AS last_request
FROM trained t LEFT JOIN per_version p ON p.model = t.model AND p.version = t.version GROUP BY ALL
"""
