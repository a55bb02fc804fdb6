"""Daily KPIs that follow the nightly loads: each load adds rows, and may withdraw an earlier load.

Distinct users can't be subtracted from a count, so a ledger keeps what each load adds to a day, per user. When a
load comes or is withdrawn, the days it touches are counted anew from the loads that still count; other days keep
the figures they had. The figures after each load are stored, so a reader can see when and how a day was restated.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, event_date, lit_ts
from feedlens.session import fresh_dir
from feedlens.sources.schemas import LOAD_LEDGER_SCHEMA, RESTATEMENT_SCHEMA
from feedlens.sources.sinks import read_if_exists
from feedlens.sources.tables import read_table

SERVICES = {"feed": "feed_loads", "messenger": "message_loads"}
COUNTERS = ["dau", "views", "likes", "messages"]
WITHDRAWALS = "load string"


def load_name(loaded_at: dt.datetime) -> str:
    return loaded_at.isoformat(timespec="microseconds").replace(":", "-")


def load_share(rows: DataFrame, service: str) -> DataFrame:
    """What a load adds: its views, likes or messages per user and day, and the load that the rows replace."""
    if service == "feed":
        counters = [count_action("view").alias("views"), count_action("like").alias("likes"), F.lit(None).cast("long").alias("messages")]
    else:
        counters = [F.lit(None).cast("long").alias("views"), F.lit(None).cast("long").alias("likes"), F.count("*").alias("messages")]
    return rows.groupBy("user_id", "replaces", event_date("time").alias("event_date")).agg(*counters)


def take_in_loads(spark: SparkSession, rows: DataFrame, service: str, root: str) -> None:
    """Takes in the loads of one service that the ledger doesn't know yet, in the order of ``loaded_at``.

    A load's KPIs are written last. A load whose KPIs are there is done; one that was stopped before is taken in
    again and overwrites what it left.
    """
    stored = read_if_exists(spark, f"{root}/{service}/kpis", RESTATEMENT_SCHEMA)
    last = None if stored is None else stored.agg(F.max("loaded_at")).first()[0]
    withdrawals = read_if_exists(spark, f"{root}/{service}/withdrawals", WITHDRAWALS)
    withdrawn = set() if withdrawals is None else {r.load for r in withdrawals.select("load").distinct().collect()}
    new = rows if last is None else rows.where(F.col("loaded_at") > lit_ts(last))
    for loaded_at in sorted(r[0] for r in new.select("loaded_at").distinct().collect()):
        withdrawn |= _take_in_load(spark, rows.where(F.col("loaded_at") == lit_ts(loaded_at)), service, loaded_at, last, withdrawn, root)
        last = loaded_at


def _take_in_load(
    spark: SparkSession, rows: DataFrame, service: str, loaded_at: dt.datetime, last: dt.datetime | None, withdrawn: set[str], root: str
) -> set[str]:
    """Adds a load to the ledger, stores the KPIs as they stand after it, and returns the loads that it withdraws."""
    ledger_path, kpis_path, name = f"{root}/{service}/ledger", f"{root}/{service}/kpis", load_name(loaded_at)
    load_share(rows, service).hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{ledger_path}/load={name}")

    # One entry for each day of the load, and for each load that it withdraws: few, however many rows there are.
    ledger = spark.read.schema(LOAD_LEDGER_SCHEMA).parquet(ledger_path)
    touched = ledger.where(F.col("load") == name).select("event_date", "replaces").distinct().collect()
    days = {r.event_date for r in touched}
    withdraws = {load_name(r.replaces) for r in touched if r.replaces is not None and r.replaces < loaded_at} - withdrawn
    if withdraws:
        spark.createDataFrame([(m,) for m in sorted(withdraws)], WITHDRAWALS).write.mode("overwrite").parquet(f"{root}/{service}/withdrawals/by={name}")
        days |= {r.event_date for r in ledger.where(F.col("load").isin(sorted(withdraws))).select("event_date").distinct().collect()}

    counting = ledger.where(F.col("event_date").isin(sorted(days)) & ~F.col("load").isin(sorted(withdrawn | withdraws)))
    per_user = counting.groupBy("event_date", "user_id").agg(*(F.sum(c).alias(c) for c in COUNTERS[1:]))
    after = per_user.groupBy("event_date").agg(F.count("*").alias("dau"), *(F.sum(c).alias(c) for c in COUNTERS[1:])).withColumn("restated", F.lit(False))
    if last is not None:
        before = spark.read.schema(RESTATEMENT_SCHEMA).parquet(f"{kpis_path}/load={load_name(last)}")
        same = reduce(and_, (F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}")) for c in COUNTERS))
        restated = F.col("before.dau").isNotNull() & ~same
        recounted = after.alias("after").join(before.alias("before"), "event_date", "left").select("event_date", *(f"after.{c}" for c in COUNTERS), restated.alias("restated"))
        untouched = before.where(~F.col("event_date").isin(sorted(days))).select("event_date", *COUNTERS, F.lit(False).alias("restated"))
        after = recounted.unionByName(untouched)
    after = after.select(F.lit(service).alias("service"), lit_ts(loaded_at).alias("loaded_at"), "event_date", *COUNTERS, "restated")
    after.coalesce(1).write.mode("overwrite").parquet(f"{kpis_path}/load={name}")
    return withdraws


def kpi_restatements(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Takes in the loads that ``root`` doesn't know yet, one by one, and returns the KPIs after every load.

    A run with the same ``root`` reads only loads that came since, so it can follow the logs night by night. The two
    logs have nothing to do with each other and are taken in side by side.
    """
    root = root or fresh_dir(spark, "kpi-restatements")
    with ThreadPoolExecutor(len(SERVICES)) as pool:
        runs = [pool.submit(take_in_loads, spark, read_table(spark, tables_dir, table), service, root) for service, table in SERVICES.items()]
    for run in runs:
        run.result()
    return read_restatements(spark, root)


def read_restatements(spark: SparkSession, root: str) -> DataFrame:
    """The KPIs after every load taken in so far, of both services."""
    found = [read_if_exists(spark, f"{root}/{service}/kpis", RESTATEMENT_SCHEMA) for service in SERVICES]
    empty = spark.createDataFrame([], RESTATEMENT_SCHEMA)
    feed, messenger = (empty if rows is None else rows for rows in found)
    return feed.unionByName(messenger, allowMissingColumns=True).select(*RESTATEMENT_SCHEMA.fieldNames())


KPI_RESTATEMENTS_SQL = """
WITH r AS (
  SELECT 'feed' AS service, loaded_at, replaces, CAST(time AS DATE) AS event_date, user_id, action FROM feed_loads
  UNION ALL
  SELECT 'messenger', loaded_at, replaces, CAST(time AS DATE), user_id, 'message' FROM message_loads),
loads AS (SELECT service, loaded_at, lag(loaded_at) OVER (PARTITION BY service ORDER BY loaded_at) AS previous
          FROM (SELECT DISTINCT service, loaded_at FROM r)),
gone AS (SELECT service, replaces AS load, min(loaded_at) AS since FROM r WHERE replaces < loaded_at GROUP BY service, replaces),
k AS (
  SELECT l.service, l.loaded_at, l.previous, r.event_date, count(DISTINCT user_id) AS dau,
         CASE WHEN l.service = 'feed' THEN count(*) FILTER (WHERE action = 'view') END AS views,
         CASE WHEN l.service = 'feed' THEN count(*) FILTER (WHERE action = 'like') END AS likes,
         CASE WHEN l.service = 'messenger' THEN count(*) END AS messages
  FROM loads l JOIN r ON r.service = l.service AND r.loaded_at <= l.loaded_at
  LEFT JOIN gone g ON g.service = r.service AND g.load = r.loaded_at AND g.since <= l.loaded_at
  WHERE g.load IS NULL GROUP BY l.service, l.loaded_at, l.previous, r.event_date)
SELECT k.service, k.loaded_at, k.event_date, k.dau, k.views, k.likes, k.messages,
       p.dau IS NOT NULL AND (k.dau, k.views, k.likes, k.messages) IS DISTINCT FROM (p.dau, p.views, p.likes, p.messages) AS restated
FROM k LEFT JOIN k p ON p.service = k.service AND p.loaded_at = k.previous AND p.event_date = k.event_date
"""
