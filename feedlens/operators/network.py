"""The network of messenger users: who writes to whom, who answers, and how closely people are connected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import event_date, ratio, week_monday
from feedlens.session import ensure_checkpoint_dir


def weekly_links(messages: DataFrame) -> DataFrame:
    """Pairs of different users of whom one wrote to the other in a week, and whether both did."""
    forward = F.col("user_id") < F.col("receiver_id")
    sent = messages.where(F.col("user_id") != F.col("receiver_id")).select(
        week_monday(event_date("time")).alias("week"), F.least("user_id", "receiver_id").alias("a"), F.greatest("user_id", "receiver_id").alias("b"), forward.alias("forward")
    )
    return sent.groupBy("week", "a", "b").agg((F.min("forward") != F.max("forward")).alias("answered"))


def messenger_network(messages: DataFrame) -> DataFrame:
    """Users, links, answered links, triangles and clustering per week.

    To find triangles, each link points from the user with fewer links to the one with more. However many links a
    user has, few point away from them: at most the square root of twice the number of links. A triangle is then one
    link whose two ends point to the same third user, so only these short lists are compared.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    links = weekly_links(messages).checkpoint()
    ends = links.select("week", F.explode(F.array("a", "b")).alias("user"))
    degrees = ends.groupBy("week", "user").agg(F.count("*").alias("d"))
    users = degrees.groupBy("week").agg(F.count("*").alias("users"), F.sum(F.expr("d * (d - 1) div 2")).alias("triples"))
    totals = links.groupBy("week").agg(F.count("*").alias("links"), F.count_if("answered").alias("answered"))

    of_a, of_b = (degrees.select("week", F.col("user").alias(end), F.col("d").alias(f"d_{end}")) for end in ("a", "b"))
    placed = links.join(of_a, ["week", "a"]).join(of_b, ["week", "b"])
    up = F.struct("d_a", "a") < F.struct("d_b", "b")
    directed = placed.select("week", F.when(up, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("high"))
    above = directed.groupBy("week", "low").agg(F.collect_list("high").alias("above"))
    of_high = above.select("week", F.col("low").alias("high"), F.col("above").alias("above_high"))
    closed = directed.join(above, ["week", "low"]).join(of_high, ["week", "high"])
    triangles = closed.groupBy("week").agg(F.sum(F.size(F.array_intersect("above", "above_high"))).alias("triangles"))
    found = F.coalesce("triangles", F.lit(0).cast("long"))
    return users.join(totals, "week").join(triangles, "week", "left").select(
        "week", "users", "links", "answered", ratio("answered", "links").alias("reciprocity"),
        found.alias("triangles"), "triples", ratio(3 * found, "triples").alias("clustering"),
    )
