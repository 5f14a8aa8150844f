"""Classification requests: comma-separated numbers cut into samples of four."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitserve.functions.text import NUMBER_PATTERN, split_fields

SAMPLE_WIDTH = 4


def parse_features(requests: DataFrame, col: str = "feature_str") -> DataFrame:
    """`numbers` (doubles in order) and their count `n`; a malformed request gets null and 0."""
    fields = split_fields(F.col(col))
    ok = F.forall(fields, lambda x: x.rlike(NUMBER_PATTERN))
    numbers = F.when(ok, F.transform(fields, lambda x: x.try_cast("double")))
    return requests.select(
        "request_id",
        numbers.alias("numbers"),
        F.coalesce(F.size(numbers), F.lit(0)).cast("int").alias("n"),
    ).withColumn("n", F.when(F.col("numbers").isNull(), F.lit(0)).otherwise(F.col("n")))


def reshape_features(parsed: DataFrame, width: int = SAMPLE_WIDTH) -> DataFrame:
    """Samples of `width` values per request; any other count gives one row with nulls."""
    good = (
        F.col("numbers").isNotNull() & (F.col("n") > 0) & (F.col("n") % width == 0)
    )
    samples = F.when(
        good,
        F.transform(
            F.sequence(F.lit(0), (F.col("n") / width).cast("int") - 1),
            lambda i: F.slice("numbers", i * width + 1, width),
        ),
    )
    return parsed.select(
        "request_id", F.posexplode_outer(samples).alias("sample_index", "features")
    ).withColumn("sample_index", F.col("sample_index").cast("int"))


# Parsing rules stated in SQL (DuckDB dialect), used as test oracles.
_FIELDS_SQL = r"""
p AS (SELECT request_id, list_transform(string_split(feature_str, ','), lambda x: trim(x, E' \t\n\r\x0B\x0C')) AS f
      FROM feature_requests),
q AS (SELECT request_id,
             CASE WHEN list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
                  THEN list_transform(f, lambda x: CAST(x AS DOUBLE)) END AS numbers
      FROM p)"""

PARSE_FEATURES_SQL = f"""
WITH {_FIELDS_SQL}
SELECT request_id, numbers, CAST(coalesce(len(numbers), 0) AS INTEGER) AS n FROM q
"""

RESHAPE_FEATURES_SQL = f"""
WITH {_FIELDS_SQL},
good AS (SELECT request_id, numbers FROM q WHERE numbers IS NOT NULL AND len(numbers) > 0 AND len(numbers) % 4 = 0)
SELECT request_id, CAST(i AS INTEGER) AS sample_index, numbers[4 * i + 1 : 4 * i + 4] AS features
FROM good, range(CAST(len(numbers) / 4 AS BIGINT)) t(i)
UNION ALL
SELECT request_id, NULL, NULL FROM q
WHERE NOT (numbers IS NOT NULL AND len(numbers) > 0 AND len(numbers) % 4 = 0)
"""
