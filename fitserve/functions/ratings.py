"""Rating-scale and hashing expressions shared by the recommender jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale: 0.5 to 5.0 in half steps.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def on_scale(rating: Column) -> Column:
    """True for a rating on the star scale; false for null or out-of-scale values."""
    return F.coalesce(rating.isin(RATING_SCALE), F.lit(False))


def hash_head(text: Column) -> Column:
    """The first 8 hex digits of md5(text), read as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_fraction_below(text: Column, threshold: int) -> Column:
    """True when `hash_head(text)` is below threshold.

    The test depends on the text only, so a split built on it is the same on every run and on any
    partitioning.
    """
    return hash_head(text) < F.lit(threshold)
