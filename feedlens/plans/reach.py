"""Weekly and monthly reach of the feed per country, OS and source, from stored sketches of each day's users.

A sketch stands for a set of users in a few kilobytes. Sketches can be merged, and a user merged in twice counts once.
So late rows are merged into their day, a job that was stopped can just run again, and the reach of
many days comes from their sketches without reading a log again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import day_number, event_date, null_as_unknown
from feedlens.session import ensure_checkpoint_dir, fresh_dir
from feedlens.sources.manifest import list_files, new_files, read_manifest, save_manifest
from feedlens.sources.schemas import FEED_SCHEMA, USER_SKETCH_SCHEMA
from feedlens.sources.sinks import write_partitions
from feedlens.sources.tables import feed_actions, table_path

DIMENSIONS = ["country", "os", "source"]
REACH_DAYS = {"wau": 7, "mau": 30}
#: 2 ** 14 registers: a standard error of 0.8 % after merging.
SKETCH_BITS = 14


def daily_sketches(feed: DataFrame) -> DataFrame:
    """One sketch of users per day, dimension and segment. A user's equal rows of a day are put together first."""
    users = feed.select("user_id", event_date("time").alias("event_date"), *(null_as_unknown(d).alias(d) for d in DIMENSIONS)).distinct()
    return users.unpivot(["event_date", "user_id"], DIMENSIONS, "dimension", "segment").groupBy("event_date", "dimension", "segment").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )


def take_in_new_rows(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Merges the users of log files added since the last run into the sketches of their days.

    Only these files are read, and only their days are written. If older files changed, all days are built anew in a
    table of their own. The list of files names the table and is saved last, so a run that was stopped is made up for.
    """
    files = list_files(spark, table_path(tables_dir, "feed_actions"))
    recorded = read_manifest(spark, f"{path}/files")
    added = new_files(recorded.get("feed_actions", {}), files) if recorded else None
    if added == []:
        return
    if added is None:
        table = f"{path}/days-{uuid.uuid4().hex}"
        sketches = daily_sketches(feed_actions(spark, tables_dir))
    else:
        table = next(iter(recorded["_table"]))
        fresh = daily_sketches(spark.read.schema(FEED_SCHEMA).parquet(*added))
        ensure_checkpoint_dir(spark)
        fresh = fresh.checkpoint()
        days = [r.event_date for r in fresh.select("event_date").distinct().collect()]  # one entry per day
        stored = spark.read.schema(USER_SKETCH_SCHEMA).parquet(table).where(F.col("event_date").isin(days))
        keys = ["event_date", "dimension", "segment"]
        sketches = fresh.unionByName(stored).groupBy(*keys).agg(F.hll_union_agg("users").alias("users")).checkpoint()
    write_partitions(sketches, table)
    save_manifest(spark, {"feed_actions": files, "_table": [(table, 0, 0)]}, f"{path}/files")


def reach(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users of the last 7 and 30 days, for every day on which a segment has rows."""
    by_day = Window.partitionBy("dimension", "segment").orderBy(day_number("event_date"))
    merged = {name: F.hll_union_agg("users").over(by_day.rangeBetween(1 - days, 0)) for name, days in REACH_DAYS.items()}
    return sketches.select(
        "event_date", "dimension", "segment", *(F.hll_sketch_estimate(users).cast("double").alias(name) for name, users in merged.items())
    )


def segment_reach(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Brings the sketches under ``path`` up to date and returns the reach of every day and segment."""
    path = path or fresh_dir(spark, "segment-reach")
    take_in_new_rows(spark, tables_dir, path)
    table = next(iter(read_manifest(spark, f"{path}/files")["_table"]))
    return reach(spark.read.schema(USER_SKETCH_SCHEMA).parquet(table))
