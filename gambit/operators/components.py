"""Connected components of a link table, without holding a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.plans.workspace import run_dir, written


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots, from links ``(a, b)``.

    The root is the smallest node of the component. Each round moves the links
    of every node to its smallest neighbour, first of larger, then of smaller
    neighbours, until only links to roots are left. Rounds are written out, so a
    lost executor costs one round at most.
    """
    spark = links.sparkSession
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = written(links.where("a <> b").select(*ordered).distinct(), run_dir(spark, "components"))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("l"))
        links = written(small.select("l.a", "l.b").where("a <> b").distinct(), run_dir(spark, "components"))
