"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import fresh_dir


def component_roots(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of the links (a, b) but the roots.

    Alternates two steps until nothing changes. Each node tells its larger neighbours, then its smaller
    ones, of the smallest node it knows. No step makes more links than there are, and their number of
    steps grows with the logarithm of the largest component. Each step is written to the shared folder.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "components")

    def written(edges: DataFrame, step: int) -> DataFrame:
        edges.distinct().write.parquet(f"{path}/{step}")
        return spark.read.schema("node long, root long").parquet(f"{path}/{step}")

    down = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges, before, step = written(links.where("a <> b").select(*down), 0), None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        told = larger.join(least, "node")
        smaller = told.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        step += 1
        edges, before = written(smaller.union(least.select("node", F.col("least").alias("root"))), step), now
