"""Telling a table's rows apart without copying them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir

ROW_KEY = ["_file", "_row"]


def with_row_keys(documents: DataFrame) -> DataFrame:
    """Add the ROW_KEY of each row: its file and its number therein, which are the same at every reading.

    Tables that aren't read from files are written first.
    """
    key = ["_metadata.file_path AS _file", "_metadata.row_index AS _row"]
    try:
        return documents.selectExpr("*", *key)
    except AnalysisException:
        return write_table(documents, new_run_dir(documents.sparkSession, "stored-documents")).selectExpr("*", *key)
