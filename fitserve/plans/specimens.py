"""Jobs over labeled specimens and classification requests, each taking `(spark, folder)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitserve.operators import drift, labels, requests
from fitserve.sources.tables import read_table


def _specimens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "specimens")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Usable specimens as feature vectors with normalized labels."""
    return labels.assemble_features(_specimens(spark, folder))


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Each specimen's half by a seeded hash of its id."""
    return labels.split_train_test(_specimens(spark, folder))


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The class dictionary of the training half."""
    return labels.index_labels(_specimens(spark, folder))


def one_hot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot targets over the class dictionary."""
    specimens = _specimens(spark, folder)
    classes = labels.class_labels(labels.index_labels(specimens))
    return labels.one_hot_labels(specimens, classes)


def class_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and mean measurements per normalized label."""
    return labels.class_feature_summary(_specimens(spark, folder))


def parse_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's numbers, or null and 0 when malformed."""
    return requests.parse_features(read_table(spark, folder, "feature_requests"))


def reshape_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each request cut into samples of four values."""
    return requests.reshape_features(requests.parse_features(read_table(spark, folder, "feature_requests")))


def monitor_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, how far the requested measurements are from the training half's."""
    return drift.feature_drift(read_table(spark, folder, "feature_requests"), _specimens(spark, folder))
