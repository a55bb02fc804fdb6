"""Outage alerts: the users of an OS drop out of the feed or the messenger, or their rows stop altogether.

Both logs are read as streams. Each batch stores its users per OS and 15-minute bucket, by day, and counts the days
that it touched anew. So rows may come however late, a replayed batch changes nothing, and a batch reads only the days
it touches. A bucket without rows never shows up in a stream; closed buckets are therefore judged by the clock, at
every run, whether or not rows came. Runs of low buckets are outages, and each outage is announced once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_date, lit_ts, quarter_hour
from feedlens.operators import monitoring as ops
from feedlens.plans.defaults import ALERT_COEF, ALERT_FIRST_DAY, SNAPSHOT_NOW
from feedlens.plans.monitoring import BUCKET, IQR_ALERTS_SQL, LOOKBACK_DAYS, last_closed_bucket
from feedlens.session import ensure_checkpoint_dir, fresh_dir
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlens.sources.sinks import append_outbox, read_if_exists, write_partitions
from feedlens.streaming.slots import read_stream

LOGS = {"feed": ("feed_actions", FEED_SCHEMA, "feed_users"), "messenger": ("message_actions", MESSAGE_SCHEMA, "message_users")}
USERS = "os string, bucket timestamp_ntz, user_id long"
OUTAGES = "service string, os string, started_at timestamp_ntz, ended_at timestamp_ntz, buckets long, fewest_users long"
SLOTS = "os string, bucket timestamp_ntz, value double, day date"


def take_in_rows(spark: SparkSession, tables_dir: str, service: str, root: str, first: dt.date) -> None:
    """Runs the stream of one log over the rows that came since the last run, and keeps its users per bucket current.

    Rows of days before ``first`` aren't needed and go.
    """
    table, schema, _ = LOGS[service]
    users_path, slots_path = f"{root}/users-{service}", f"{root}/slots-{service}"

    def store(batch: DataFrame, number: int) -> None:
        batch = batch.where(F.col("os").isNotNull() & (event_date("time") >= F.lit(first)))
        users = batch.select("os", quarter_hour("time").alias("bucket"), "user_id").distinct()
        users = users.withColumn("day", event_date("bucket")).withColumn("batch", F.lit(number)).hint("rebalance", "day")
        users.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(users_path)
        days = [r.day for r in batch.select(event_date("time").alias("day")).distinct().collect()]
        folders = [f"{users_path}/day={day}" for day in sorted(days)]
        if folders:
            stored = spark.read.schema(USERS).option("recursiveFileLookup", True).parquet(*folders)
            counts = stored.groupBy("os", "bucket").agg(F.count_distinct("user_id").cast("double").alias("value"))
            write_partitions(counts.withColumn("day", event_date("bucket")), slots_path, "day")

    query = (
        read_stream(spark, tables_dir, table, schema).writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{root}/checkpoint-{service}").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def slot_users(spark: SparkSession, root: str, first: dt.date) -> DataFrame:
    """Stored users per OS, metric and bucket from a day on."""
    parts = []
    for service, (_, _, metric) in LOGS.items():
        stored = read_if_exists(spark, f"{root}/slots-{service}", SLOTS)
        stored = spark.createDataFrame([], SLOTS) if stored is None else stored.where(F.col("day") >= F.lit(first))
        parts.append(stored.select("os", F.lit(metric).alias("metric"), "bucket", "value"))
    return parts[0].unionByName(parts[1])


def find_outages(values: DataFrame, first: dt.datetime, now: dt.datetime, coef: float) -> DataFrame:
    """Longest runs of buckets with fewer users than the lower bound of the same time on the 14 days before.

    Only buckets between ``first`` and ``now`` that have closed count; those without rows have 0 users. An outage
    whose last bucket is the latest one has no end yet.
    """
    metrics = {metric: service for service, (_, _, metric) in LOGS.items()}
    latest = last_closed_bucket(now)
    grid = ops.bucket_grid(ops.value_oses(values), first, latest).where(F.col("metric").isin(list(metrics)))
    scored = ops.score_buckets(values.where(F.col("bucket") <= lit_ts(latest)), grid, coef)
    place = F.row_number().over(Window.partitionBy("os", "metric").orderBy("bucket"))
    low = scored.withColumn("place", place).where(F.col("value") < F.col("lower"))
    low = low.withColumn("run", F.col("place") - F.row_number().over(Window.partitionBy("os", "metric").orderBy("bucket")))
    runs = low.groupBy("os", "metric", "run").agg(
        F.min("bucket").alias("started_at"), F.max("bucket").alias("last"), F.count("*").alias("buckets"), F.min("value").cast("long").alias("fewest_users")
    )
    service = F.when(F.col("metric") == "feed_users", "feed").otherwise("messenger")
    end = F.when(F.col("last") < lit_ts(latest), F.col("last") + F.lit(BUCKET))
    return runs.select(service.alias("service"), "os", "started_at", end.alias("ended_at"), "buckets", "fewest_users")


def announce(spark: SparkSession, found: DataFrame, known: DataFrame | None, outbox: str) -> None:
    """Appends a message for each outage that no earlier message is about.

    ``known`` has the outages of the run before, all of them announced. Late rows may move, shorten or split an
    outage; what is left still overlaps the one that was known and isn't announced again.
    """
    start = F.date_format("started_at", "yyyy-MM-dd HH:mm")
    if known is not None:
        same = [F.col(f"f.{c}") == F.col(f"k.{c}") for c in ("service", "os")]
        overlap = [F.col("f.started_at") < until("k"), F.col("k.started_at") < until("f")]
        found = found.alias("f").join(known.alias("k"), reduce(and_, same + overlap), "left_anti")
    messages = found.select(
        F.concat_ws("|", F.lit("outage"), "service", "os", start).alias("message_key"),
        F.lit("outage").alias("kind"),
        start.alias("period"),
        F.format_string("Outage: %s on %s has fewer users than usual since %s, down to %d", "service", "os", start, "fewest_users").alias("text"),
    )
    append_outbox(spark, messages, outbox)


def until(outage: str) -> Column:
    return F.col(f"{outage}.started_at") + F.make_dt_interval(mins=(F.col(f"{outage}.buckets") * 15).cast("int"))


def stream_outage_alerts(
    spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = SNAPSHOT_NOW,
    first_day: dt.date = ALERT_FIRST_DAY, coef: float = ALERT_COEF,
) -> DataFrame:
    """Takes in what the logs brought since the last run, announces new outages, and returns all since ``first_day``.

    Meant to run every 15 minutes with the same ``root``, which holds the stream checkpoints, the users per bucket
    and the outbox. A run that finds no new rows still judges the buckets that have closed.
    """
    root = root or fresh_dir(spark, "outage-stream")
    history = first_day - dt.timedelta(days=LOOKBACK_DAYS)
    for service in LOGS:
        take_in_rows(spark, tables_dir, service, root, history)
    values = slot_users(spark, root, history)
    ensure_checkpoint_dir(spark)
    found = find_outages(values, dt.datetime.combine(first_day, dt.time()), now, coef).checkpoint()
    announce(spark, found, read_if_exists(spark, f"{root}/known", OUTAGES), f"{root}/outbox")
    found.write.mode("overwrite").parquet(f"{root}/known")  # last, so that a stop before it loses no message
    return found


STREAM_OUTAGE_ALERTS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY os, metric ORDER BY bucket) AS place
           FROM ({IQR_ALERTS_SQL}) WHERE metric IN ('feed_users', 'message_users')),
low AS (SELECT *, place - row_number() OVER (PARTITION BY os, metric ORDER BY bucket) AS run FROM s WHERE value < lower)
SELECT CASE metric WHEN 'feed_users' THEN 'feed' ELSE 'messenger' END AS service, os, min(bucket) AS started_at,
       CASE WHEN max(bucket) < TIMESTAMP '2025-12-29 11:45:00' THEN max(bucket) + INTERVAL 15 MINUTE END AS ended_at,
       count(*) AS buckets, CAST(min(value) AS BIGINT) AS fewest_users
FROM low GROUP BY os, metric, run
"""
