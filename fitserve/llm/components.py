"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links between long ids `a` and `b`: every linked `id` but the smallest of its component,
    with that smallest id as `root`.

    Each turn points all neighbours of an id at the smallest of them, first the larger neighbours
    and then the smaller ones, until every component is a star around its smallest id; the number
    of turns grows with the logarithm of the longest chain. Minima are combined before each
    shuffle, and each turn's links are a written table, so a lost executor costs one turn at most.
    """
    spark = links.sparkSession
    ends = links.where(F.col("a") != F.col("b"))
    ends = ends.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct()
    while True:
        ends = write_table(ends, new_run_dir(spark, "links"))
        inner = ends.select("root").distinct().join(ends.select(F.col("id").alias("root")), "root", "left_semi")
        forks = ends.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("id").alias("root"))
        if inner.unionByName(forks).isEmpty():
            return ends
        both = ends.unionByName(ends.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least"))
        least = least.select("id", F.least("id", "least").alias("least"))
        larger = both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        # An id that is itself the smallest so far keeps its link through its larger neighbours.
        larger = write_table(larger.where("id > root").distinct(), new_run_dir(spark, "links"))
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").where("root > least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        ends = smaller.unionByName(least.withColumnRenamed("least", "root")).distinct()
