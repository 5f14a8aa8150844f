"""Labeled measurements: feature vectors, the seeded split, the class dictionary and one-hot targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitserve.functions.ratings import hash_fraction_below, hash_head
from fitserve.operators.ids import row_positions
from fitserve.functions.text import strip

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPLIT_SEED = 1201
HALF = 2**31


def normalized_label(species: Column) -> Column:
    """The label as compared everywhere: outer white space removed, lower-cased."""
    return F.lower(strip(species))


def is_train(key: Column, seed: int = SPLIT_SEED, threshold: int = HALF) -> Column:
    """True for the training half: md5 of '<seed>:<key>' decides, so the split needs no shuffle."""
    return hash_fraction_below(F.concat(F.lit(f"{seed}:"), key.cast("string")), threshold)


def split_train_test(
    specimens: DataFrame,
    key: str = "specimen_id",
    seed: int = SPLIT_SEED,
    train_size: float = 0.5,
    exact: bool = False,
) -> DataFrame:
    """Each row's half, 'train' or 'test', from a seeded hash of its (unique) id.

    By default a row is in training when its hash falls in the lowest `train_size` of the hash
    range, so the split needs no shuffle and about that share of rows lands in training. With
    `exact`, rows are ranked by (hash, id) and exactly floor(n * train_size) go to training.
    """
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    if not exact:
        threshold = int(train_size * 2**32)
        return specimens.select(
            key, F.when(hash_fraction_below(text, threshold), "train").otherwise("test").alias("split")
        )
    ranked = row_positions(specimens.select(key, hash_head(text).alias("_h")), ["_h", key])
    cut = int(specimens.count() * train_size)
    return ranked.select(key, F.when(F.col("position") < cut, "train").otherwise("test").alias("split"))


SPLIT_TRAIN_TEST_SQL = """
SELECT specimen_id,
       CASE WHEN ('0x' || substr(md5('1201:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT
                 < 2147483648 THEN 'train' ELSE 'test' END AS split
FROM specimens
"""


def usable(specimens: DataFrame) -> DataFrame:
    """Rows with four measurements and a species."""
    cond = F.col("species").isNotNull()
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return specimens.where(cond)


def assemble_features(specimens: DataFrame, feature_cols: list[str] = MEASUREMENTS, label_col: str = "species") -> DataFrame:
    """Usable rows as `features` (table order, unscaled) and a normalized `label`."""
    return usable(specimens).select(
        "specimen_id",
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
        normalized_label(F.col(label_col)).alias("label"),
    )


ASSEMBLE_FEATURES_SQL = """
SELECT specimen_id, [sepal_length, sepal_width, petal_length, petal_width] AS features,
       lower(trim(species, E' \\t\\n\\r\\x0B\\x0C')) AS label
FROM specimens
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
  AND petal_width IS NOT NULL AND species IS NOT NULL
"""


def labeled_halves(specimens: DataFrame) -> DataFrame:
    """Assembled rows with a boolean `train` column."""
    return assemble_features(specimens).withColumn("train", is_train(F.col("specimen_id")))


def index_labels(specimens: DataFrame) -> DataFrame:
    """The class dictionary: sorted distinct training labels with 0-based indexes.

    The distinct aggregate shrinks the input to one row per class before the global ordering,
    so only the class names are ever ranked in one place.
    """
    labels = labeled_halves(specimens).where("train").select("label").distinct()
    return labels.select(
        (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("class_index"),
        "label",
    )


INDEX_LABELS_SQL = """
WITH t AS (
  SELECT DISTINCT lower(trim(species, E' \\t\\n\\r\\x0B\\x0C')) AS label FROM specimens
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
    AND petal_width IS NOT NULL AND species IS NOT NULL
    AND ('0x' || substr(md5('1201:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT < 2147483648)
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index, label FROM t
"""


def class_labels(dictionary: DataFrame) -> list[str]:
    """The class dictionary as a Python list in index order (it has one row per class)."""
    return [r["label"] for r in dictionary.orderBy("class_index").collect()]


def class_index_of(label: Column, classes: list[str]) -> Column:
    """The 0-based index of a label in the dictionary, null when absent."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), label)
    return F.when(pos > 0, (pos - 1).cast("int"))


def one_hot_labels(specimens: DataFrame, classes: list[str]) -> DataFrame:
    """Each usable row's label as a one-hot vector over the dictionary (zeros when unknown)."""
    idx = class_index_of(normalized_label(F.col("species")), classes)
    n = len(classes)
    target = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)) if n else F.array().cast("array<int>"),
        lambda i: F.when(i == F.col("class_index"), 1.0).otherwise(0.0),
    )
    return (
        usable(specimens)
        .select("specimen_id", idx.alias("class_index"))
        .withColumn("target", target)
    )


def class_feature_summary(specimens: DataFrame) -> DataFrame:
    """Per normalized label (null species its own group): row count and mean measurements."""
    return specimens.groupBy(normalized_label(F.col("species")).alias("label")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.avg(c).alias(f"mean_{c}") for c in MEASUREMENTS],
    )


CLASS_FEATURE_SUMMARY_SQL = """
SELECT lower(trim(species, E' \\t\\n\\r\\x0B\\x0C')) AS label, count(*) AS row_count,
       avg(sepal_length) AS mean_sepal_length, avg(sepal_width) AS mean_sepal_width,
       avg(petal_length) AS mean_petal_length, avg(petal_width) AS mean_petal_width
FROM specimens GROUP BY 1
"""

ONE_HOT_LABELS_SQL = """
WITH usable AS (
  SELECT specimen_id, lower(trim(species, E' \\t\\n\\r\\x0B\\x0C')) AS label,
         ('0x' || substr(md5('1201:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT < 2147483648 AS train
  FROM specimens
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
    AND petal_width IS NOT NULL AND species IS NOT NULL),
dict AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index
         FROM (SELECT DISTINCT label FROM usable WHERE train)),
c AS (SELECT count(*) AS n FROM dict)
SELECT u.specimen_id, d.class_index,
       list_transform(range(c.n), lambda i: CASE WHEN i = d.class_index THEN 1.0 ELSE 0.0 END::DOUBLE) AS target
FROM usable u LEFT JOIN dict d ON d.label = u.label CROSS JOIN c
"""
