"""Single lines and requests that must not stop a load. All of them are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from fitserve.operators.requests import parse_features
from fitserve.plans import landing as loads


def lines(spark, kind, header, *rows):
    return spark.createDataFrame([(f"{kind}/a.csv", i + 1, x) for i, x in enumerate([header, *rows])], "file_name string, line_no long, line string")


@pytest.mark.parametrize("end", ["\u2028", "\u0085", "\u2029", "x"])
def test_feature_strings_with_line_separators(spark, end):
    table = spark.createDataFrame([(1, "1,2,3,4" + end), (2, "1,2,3,4")], "request_id long, feature_str string")
    found = {r["request_id"]: (r["numbers"], r["n"]) for r in parse_features(table).collect()}
    assert found == {1: (None, 0), 2: ([1.0, 2.0, 3.0, 4.0], 4)}


def test_interrupted_load_is_finished_before_new_files(spark, tmp_path, monkeypatch):
    folder, store = str(tmp_path / "tables"), str(tmp_path / "store")
    header = "userId,movieId,rating,timestamp"
    movies = spark.createDataFrame([(1, "A", "B")], "movie_id long, title string, genres string")
    movies.write.parquet(f"{folder}/movies.parquet")
    first = lines(spark, "ratings", header, "1,2,3.5,0")
    second = first.selectExpr("'ratings/b.csv' AS file_name", "line_no", "line")
    first.write.parquet(f"{folder}/landing_lines.parquet")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(loads, "_upsert", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.ingest_landing_files(spark, folder, store)
    second.write.mode("append").parquet(f"{folder}/landing_lines.parquet")
    assert sorted(r["file_name"] for r in loads.ingest_landing_files(spark, folder, store).collect()) == ["ratings/a.csv", "ratings/b.csv"]
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/ratings").count() == 2
    assert loads.ingest_landing_files(spark, folder, store).count() == 0
