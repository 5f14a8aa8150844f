from __future__ import annotations
from fitserve.sources.files import landed_lines, read_labeled


def test_a_large_file_is_read_by_many_tasks_with_exact_line_numbers(spark, tmp_path):
    drop = tmp_path / "a drop"
    drop.mkdir()
    texts = {
        "long.csv": "".join(f"line {i}" + "x" * (i % 90) + ("\r\n" if i % 7 == 0 else "\n") for i in range(2000)),
        "blank + lines.csv": "\n\nlast without line feed",
        "empty.csv": "",
    }
    for name, text in texts.items():
        (drop / name).write_bytes(text.encode())
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "4096")
    try:
        lines = landed_lines(spark, str(drop), root=str(drop), staging=str(tmp_path / "staged"))
        got = sorted(tuple(r) for r in lines.collect())
    finally:
        spark.conf.set(size, usual)
    want = [(n, i, line) for n, t in texts.items() if t for i, line in enumerate(t.removesuffix("\n").split("\n"), 1)]
    assert got == sorted(want)
    assert spark.read.parquet(str(tmp_path / "staged")).where("_file LIKE '%long%'").select("_start").distinct().count() > 10


def test_read_labeled_with_and_without_schema(spark, tmp_path):
    f = tmp_path / "iris.csv"
    f.write_text("sepal_length,sepal_width,petal_length,petal_width,species\n5.1,3.5,1.4,0.2,a\n6.0,2.9,4.5,1.5,b\n")
    inferred = read_labeled(spark, str(f))
    assert dict(inferred.dtypes)["sepal_length"] == "double" and inferred.count() == 2
    typed = read_labeled(spark, str(f), "sepal_length double, sepal_width double, petal_length double, petal_width double, species string")
    assert [r.species for r in typed.orderBy("sepal_length").collect()] == ["a", "b"]
