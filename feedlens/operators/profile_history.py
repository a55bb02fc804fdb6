"""The history of users' profiles: each value of each attribute with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.engagement import half_hour
from feedlens.session import ensure_checkpoint_dir, fresh_dir

ATTRIBUTES = ["gender", "age", "os", "source", "exp_group", "country", "city"]
EACH = ["user_id", "attribute"]


def changes(values: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``values`` whose value differs from the one before, by time and then by value."""
    before = F.lag("value").over(Window.partitionBy(*keys).orderBy("time", "value"))
    return values.withColumn("_before", before).where(~F.col("value").eqNullSafe(F.col("_before"))).drop("_before")


def attribute_values(rows: DataFrame, *others: str) -> DataFrame:
    """One row per attribute that isn't null, with the columns ``others`` beside it."""
    pairs = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES))
    return rows.select("user_id", *others, F.explode(pairs).alias("pair")).select("user_id", *others, "pair.*").where(F.col("value").isNotNull())


def profile_spans(rows: DataFrame) -> DataFrame:
    """Values of whole profiles with the first and last time of each, and whether spans of different values overlap.

    ``returns`` tells that a user had two values of an attribute by turns, so that their spans don't show the order.
    """
    profiles = rows.groupBy("user_id", *ATTRIBUTES).agg(F.min("time").alias("time"), F.max("time").alias("last"))
    ordered = Window.partitionBy(*EACH).orderBy("time", "value")
    spans = attribute_values(profiles.repartition("user_id"), "time", "last").select(
        "*", F.lag("value").over(ordered).alias("before"),
        F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("last_before"),
    )
    overlaps = (F.col("value") != F.col("before")) & (F.col("last_before") >= F.col("time"))
    return spans.withColumn("returns", F.coalesce(F.max(overlaps).over(Window.partitionBy(*EACH)), F.lit(False)))


def interleaved_versions(values: DataFrame) -> DataFrame:
    """First rows of all versions where values come and go.

    Nearly always an attribute has one value in a half hour, so rows are first summed up to each value's earliest time
    there, wherever they are. Only half hours with several values are read again and put in order row by row. What is then
    ordered per user has hardly more rows than half hours, even for an account that never rests.
    """
    values = values.withColumn("slice", half_hour("time"))
    keys = [*EACH, "slice"]
    firsts = values.groupBy(*keys, "value").agg(F.min("time").alias("time"))
    firsts = firsts.withColumn("n", F.count("*").over(Window.partitionBy(*keys))).checkpoint()
    several = firsts.where("n > 1").select(*keys).distinct()
    mixed = changes(values.join(several, keys, "left_semi").select(*keys, "time", "value"), keys)
    return changes(firsts.where("n = 1").select(*keys, "time", "value").unionByName(mixed), EACH)


def profile_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per version of an attribute: a longest run of equal values of a user, nulls left out.

    Profiles seldom change, so rows are summed up to each user's distinct profiles before anything is shuffled. Their spans
    give the versions, except where a user had values by turns: only the rows of these users are read again.
    """
    spark = feed.sparkSession
    ensure_checkpoint_dir(spark)
    columns = ["user_id", "time", *(F.col(a).cast("string").alias(a) for a in ATTRIBUTES)]
    rows = feed.select(*columns).unionByName(messages.select(*columns))
    path = fresh_dir(spark, "profile-spans")
    spans = profile_spans(rows).where("returns or before is null or value != before").select(*EACH, "value", "time", "returns")
    spans.write.parquet(path)
    spans = spark.read.schema(spans.schema).parquet(path)
    by_turns = spans.where("returns").groupBy("user_id").agg(F.collect_set("attribute").alias("by_turns"))
    by_turns.write.parquet(f"{path}-by-turns")  # read from there, its size is known and a small one is broadcast
    by_turns = spark.read.schema(by_turns.schema).parquet(f"{path}-by-turns")
    again = attribute_values(rows.join(by_turns, "user_id"), "time", "by_turns").where(F.array_contains("by_turns", F.col("attribute")))
    versions = spans.where("not returns").select(*EACH, "value", "time").unionByName(interleaved_versions(again).select(*EACH, "value", "time"))
    until = F.lead("time").over(Window.partitionBy(*EACH).orderBy("time", "value"))
    return versions.select(*EACH, "value", F.col("time").alias("valid_from"), until.alias("valid_to"))
