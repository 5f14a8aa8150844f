"""Writing job results as tables and reading them back, so a caller sees exactly what was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result as a Parquet table (replacing an earlier run at that path) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, key: str, path: str, column: str = "json_line") -> DataFrame:
    """Write one JSON object per line as a text folder; read back the key and the line."""
    df.select(column).write.mode("overwrite").text(path)
    lines = df.sparkSession.read.text(path)
    key_type = df.schema[key].dataType.simpleString()
    return lines.select(F.get_json_object("value", f"$.{key}").cast(key_type).alias(key), F.col("value").alias(column))
