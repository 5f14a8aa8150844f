from __future__ import annotations

import os

from pyspark.sql import functions as F

from fitserve.plans import landing as landing_jobs
from fitserve.sources.tables import read_table

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


# Hand-made landed files, including a repeated header, blanks, carriage returns and bad fields.
ODD_LINES = [
    ("ratings/2025/a.csv", 1, "userId,movieId,rating,timestamp"),
    ("ratings/2025/a.csv", 2, "1,2,4.5,964982703"),
    ("ratings/2025/a.csv", 3, "1,2,4.5"),
    ("ratings/2025/a.csv", 4, "userId,movieId,rating,timestamp"),
    ("ratings/2025/a.csv", 5, "1,x,4.5"),
    ("ratings/2025/a.csv", 6, "1,2"),
    ("ratings/2025/a.csv", 7, ""),
    ("ratings/2025/a.csv", 8, " 3 , 4 ,-0.5,100,web\r"),
    ("ratings/2025/a.csv", 9, "1,2,4.5,964982703"),
    ("movies/2025/m.csv", 1, "movieId,title,genres"),
    ("movies/2025/m.csv", 2, '1,"Harbor, The (1999)",Drama'),
    ("movies/2025/m.csv", 3, '2,"Say ""Hi"", Bo (2001)",Comedy'),
    ("movies/2025/m.csv", 4, '3,"Unclosed (2000),Drama'),
    ("movies/2025/m.csv", 5, "4,Two fields only"),
    ("movies/2025/m.csv", 6, '5,"  Spaced  ",Drama|War\r'),
    ("movies/2025/m.csv", 7, "x5,Bad id,Drama"),
    ("specimens/2025/s.csv", 1, "sepal_length,sepal_width,petal_length,petal_width,species"),
    ("specimens/2025/s.csv", 2, "5.1,3.5,1.4,0.2, Amberleaf "),
    ("specimens/2025/s.csv", 3, "5.1,,1.4,0.2,"),
    ("specimens/2025/s.csv", 4, "5.1;3.5;1.4;0.2;amberleaf"),
    ("specimens/2025/s.csv", 5, "5.1,3.5,1.4,abc,amberleaf"),
    ("other/x.csv", 1, "a,b"),
    ("other/x.csv", 2, "1,2"),
]


def test_ingest_reports_and_skips_loaded_files(spark, sf001, tmp_path):
    store = str(tmp_path / "landing")
    first = landing_jobs.ingest_landing_files(spark, sf001, store)
    lines = read_table(spark, sf001, "landing_lines")
    assert first.agg(F.sum("lines")).first()[0] == lines.count()
    for r in first.collect():
        assert r.lines == r.header_lines + r.accepted + r.rejected
    accepted_ratings = spark.read.parquet(os.path.join(store, "ratings")).count()
    assert accepted_ratings == landing_jobs.read_rating_files(spark, sf001).count()
    again = landing_jobs.ingest_landing_files(spark, sf001, store)
    assert again.count() == 0
    assert spark.read.parquet(os.path.join(store, "ratings")).count() == accepted_ratings
