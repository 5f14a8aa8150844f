"""How far the measurements that a service is asked about have moved from those it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitserve.operators import labels
from fitserve.operators.requests import parse_features, reshape_features


def _values(rows: DataFrame, features: Column, *keys: str) -> DataFrame:
    """How often each number occurs for each feature: keys, feature, value, n."""
    names = F.array(*[F.lit(name) for name in labels.MEASUREMENTS])
    pairs = rows.select(*keys, F.explode(F.arrays_zip(names.alias("feature"), features.alias("value"))).alias("p"))
    return pairs.select(*keys, "p.feature", "p.value").groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def feature_drift(requests: DataFrame, specimens: DataFrame) -> DataFrame:
    """Per calendar month (UTC) and measurement: month, feature, samples and distance.

    `distance` is the largest difference between the share of training values at or below a number
    and the share of the month's requested values at or below it, over all numbers (the statistic of
    the two-sample Kolmogorov-Smirnov test): 0 for equal distributions, 1 for ranges that don't overlap.
    Malformed requests don't count; without training values there are no rows.

    Between two neighbouring values of a month only the training share changes, and it only grows. So
    it is enough to look at each of the month's values, and just below it. Both tables are reduced to
    counts per distinct number before anything is ordered.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int"))
    # Samples are only told apart by month here, so the month stands in for the request's id.
    keyed = requests.select(F.trunc(day, "month").alias("request_id"), "feature_str")
    samples = reshape_features(parse_features(keyed)).where("features IS NOT NULL").withColumnRenamed("request_id", "month")
    asked = _values(samples, F.col("features"), "month")
    halves = labels.labeled_halves(specimens).where("train")
    trained = _values(halves, F.col("features"))

    # One row per number of either table, with the share of training values below it and up to it.
    numbers = trained.unionByName(asked.select("feature", "value", F.lit(0).cast("long").alias("n"))).groupBy("feature", "value").agg(F.sum("n").alias("here"))
    up_to = F.sum("here").over(Window.partitionBy("feature").orderBy("value"))
    total = F.sum("here").over(Window.partitionBy("feature"))
    shares = numbers.select("feature", "value", ((up_to - F.col("here")) / total).alias("below"), (up_to / total).alias("up_to"))

    own = Window.partitionBy("month", "feature")
    reached = F.sum("n").over(own.orderBy("value"))
    months = asked.select("*", reached.alias("reached"), F.sum("n").over(own).alias("samples"))
    gap = F.greatest(
        F.abs(F.col("below") - (F.col("reached") - F.col("n")) / F.col("samples")),
        F.abs(F.col("up_to") - F.col("reached") / F.col("samples")),
    )
    return (
        months.join(shares, ["feature", "value"])
        .groupBy("month", "feature", "samples")
        .agg(F.max(gap).alias("distance"))
        .where("distance IS NOT NULL")
        .select("month", "feature", "samples", "distance")
    )


# The same by comparing the shares at every number of either table (DuckDB dialect).
FEATURE_DRIFT_SQL = r"""
WITH parts AS (
  SELECT requested_at, list_transform(string_split(feature_str, ','), lambda x: trim(x, E' \t\n\r\x0B\x0C')) AS f FROM feature_requests),
good AS (
  SELECT CAST(date_trunc('month', requested_at AT TIME ZONE 'UTC') AS DATE) AS month, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS v
  FROM parts
  WHERE len(f) % 4 = 0 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))),
places AS (SELECT month, unnest(v) AS value, unnest(range(len(v))) % 4 AS place FROM good),
names AS (SELECT * FROM (VALUES (0, 'sepal_length'), (1, 'sepal_width'), (2, 'petal_length'), (3, 'petal_width')) t(place, feature)),
asked AS (SELECT month, feature, value FROM places JOIN names USING (place)),
half AS (
  SELECT * FROM specimens
  WHERE ('0x' || substr(md5('1201:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT < 2147483648
    AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
    AND species IS NOT NULL),
trained AS (
  SELECT 'sepal_length' AS feature, sepal_length AS value FROM half UNION ALL SELECT 'sepal_width', sepal_width FROM half
  UNION ALL SELECT 'petal_length', petal_length FROM half UNION ALL SELECT 'petal_width', petal_width FROM half),
numbers AS (SELECT feature, value FROM trained UNION SELECT feature, value FROM asked),
trained_share AS (
  SELECT n.feature, n.value, count(*) FILTER (t.value <= n.value) / count(*) AS share
  FROM numbers n JOIN trained t USING (feature) GROUP BY ALL),
month_share AS (
  SELECT a.month, n.feature, n.value, count(*) FILTER (a.value <= n.value) / count(*) AS share, count(*) AS samples
  FROM numbers n JOIN asked a USING (feature) GROUP BY ALL)
SELECT month, feature, samples, max(abs(m.share - t.share)) AS distance
FROM month_share m JOIN trained_share t USING (feature, value) GROUP BY ALL
"""
