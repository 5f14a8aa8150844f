"""Reading dropped CSV files themselves.

`landed_lines` turns a folder of text files into the `(file_name, line_no, line)` rows that the
landed-file readers take, so files can be loaded straight from where they are dropped. A large file
is read by many tasks, one per split, and its lines still get their exact numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir


def landed_lines(spark: SparkSession, path: str, root: str | None = None, staging: str | None = None) -> DataFrame:
    """One row per text line of every file under `path`: file_name (relative to `root`), line_no, line.

    Lines end at line feeds; a carriage return before one is kept, as the readers expect. A final
    line feed does not start another line, and an empty file has no lines.

    The lines are written to `staging` first, with their split and their order inside it, since a
    second scan could split the files elsewhere. The line counts of the splits before it then give
    each split the number of its first line.
    """
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    staged = write_table(
        files.select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        ),
        staging or new_run_dir(spark, "landed-lines"),
    )
    splits = staged.groupBy("_file", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_lines").over(before), F.lit(0))
    name = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))  # paths come as URIs, where a plus stays
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.regexp_replace(name, "^.*?" + _escape(prefix), "")
    shifts = splits.select("_file", "_start", name.alias("file_name"), (earlier + 1 - F.col("_first")).alias("_shift"))
    return staged.join(shifts, ["_file", "_start"]).select("file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def _escape(text: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in text)


def read_labeled(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A CSV file with a header line; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
