"""JSON Lines export in the service's response format: one object per row, keys sorted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_object(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object of the given columns with keys in sorted order."""
    names = sorted(columns if columns is not None else df.columns)
    return F.to_json(F.struct(*[F.col(n) for n in names]))
