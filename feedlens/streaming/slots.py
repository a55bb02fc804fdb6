"""Slot metrics and alert scoring over the logs read as streams.

A bucket closes once its log has a row more than the allowed lateness after the bucket's end; rows that
come for it later are left out. A batch counts the buckets that it closes straight from its rows. Only users of
buckets that are still open are stored, for the next batch to go on from, so what is kept between
batches covers little more than the lateness, however many rows a batch has.

Each micro-batch is written under its batch id with overwrite, so a replayed batch after a
restart rewrites the same files instead of adding rows; alerts go through the outbox, which
skips keys it already holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, day_number, minute_of_day, quarter_hour, ratio
from feedlens.operators.monitoring import FEED_METRICS, MESSAGE_METRICS, alert_messages, with_bounds
from feedlens.session import fresh_dir
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, SLOT_HISTORY_SCHEMA
from feedlens.sources.sinks import append_outbox, read_if_exists, write_partitions
from feedlens.sources.tables import check_columns, feed_actions, message_actions, table_path

SLOT_COLUMNS = ["source", "os", "bucket", "active_users", "likes", "views", "messages"]
OPEN_SCHEMA = "os string, user_id long, likes long, views long, messages long, time timestamp_ntz"
SCORE_COLUMNS = ["os", "metric", "bucket", "value", "lower", "upper", "is_alert"]


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table folder or single Parquet file of ``tables_dir`` read as a stream with a declared schema."""
    path = table_path(tables_dir, name)
    check_columns(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def first_open(rows: DataFrame, lateness: str) -> dt.datetime:
    """Start of the earliest bucket that no row lies more than ``lateness`` behind the end of."""
    since = F.max("time") - F.expr(f"INTERVAL '{lateness}'") - F.expr("INTERVAL '15 minutes'")
    since = rows.agg(since).first()[0] or dt.datetime.min
    return since + (dt.datetime.min - since) % dt.timedelta(minutes=15)


def close_buckets(batch: DataFrame, source: str, open_path: str, number: int, lateness: str) -> DataFrame:
    """The buckets that a batch closes. Users of buckets that stay open are written for the next batch."""
    def since(start: dt.datetime) -> F.Column:
        return F.col("time") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")

    rows = batch
    if number:
        before = batch.sparkSession.read.schema(OPEN_SCHEMA).parquet(f"{open_path}/batch_id={number - 1}")
        rows = rows.where(since(first_open(before, lateness))).unionByName(before)
    start = first_open(rows, lateness)
    counts = [F.sum(c).alias(c) for c in ("likes", "views", "messages")]
    bucket = quarter_hour("time").alias("bucket")
    still_open = rows.where(since(start)).groupBy("os", bucket, "user_id").agg(*counts, F.max("time").alias("time"))
    still_open.drop("bucket").write.mode("overwrite").parquet(f"{open_path}/batch_id={number}")
    slots = rows.where(~since(start)).groupBy("os", bucket).agg(F.count_distinct("user_id").alias("active_users"), *counts)
    counted = ("likes", "views") if source == "feed" else ("messages",)
    columns = (F.col(c) if c in counted else F.lit(None).cast("long").alias(c) for c in ("likes", "views", "messages"))
    return slots.select(F.lit(source).alias("source"), "os", "bucket", "active_users", *columns)


def slot_rows(log: DataFrame, source: str) -> DataFrame:
    """The rows of a log that belong to an OS, each with what it counts for."""
    action = F.col("action") if source == "feed" else F.lit("message")
    counts = (F.coalesce((action == kind).cast("long"), F.lit(0)).alias(f"{kind}s") for kind in ("like", "view", "message"))
    return log.where(F.col("os").isNotNull()).select("os", "user_id", *counts, "time")


def _batch_slots(feed: DataFrame, messages: DataFrame) -> DataFrame:
    f = feed.where(F.col("os").isNotNull()).groupBy("os", quarter_hour("time").alias("bucket")).agg(
        F.count_distinct("user_id").alias("active_users"), count_action("like").alias("likes"), count_action("view").alias("views")
    ).select(F.lit("feed").alias("source"), "*", F.lit(None).cast("long").alias("messages"))
    m = messages.where(F.col("os").isNotNull()).groupBy("os", quarter_hour("time").alias("bucket")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("messages")
    ).select(F.lit("messenger").alias("source"), "os", "bucket", "active_users",
             F.lit(None).cast("long").alias("likes"), F.lit(None).cast("long").alias("views"), "messages")
    return f.unionByName(m).select(*SLOT_COLUMNS)


def _run(spark: SparkSession, tables_dir: str, root: str, handler, lateness: str) -> None:
    """Runs one query for each log; ``handler`` gets the buckets each batch closes with a name that a replay repeats.

    A log has a latest time of its own, so one that runs ahead never makes rows of the other late.
    """
    for source, name, schema in (("feed", "feed_actions", FEED_SCHEMA), ("messenger", "message_actions", MESSAGE_SCHEMA)):
        def close(batch: DataFrame, number: int, source: str = source) -> None:
            handler(close_buckets(batch, source, f"{root}/open-{source}", number, lateness), f"{source}-{number}")

        query = (
            slot_rows(read_stream(spark, tables_dir, name, schema), source)
            .writeStream.foreachBatch(close)
            .option("checkpointLocation", f"{root}/checkpoint-{source}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def _emitted(spark: SparkSession, path: str) -> DataFrame | None:
    """Buckets the stream itself emitted (batches other than the end-of-input close)."""
    stored = read_if_exists(spark, path)
    if stored is None:
        return None
    return stored.where(F.col("batch_id").cast("string") != "end").select(*SLOT_COLUMNS)


def _tail(spark: SparkSession, tables_dir: str, stored: DataFrame | None) -> DataFrame:
    """Buckets still open when a bounded input ends, from the rows after the last emitted bucket.

    A log's buckets close in order of time, so every bucket that was not emitted starts after its latest
    emitted one. One aggregate row for each log gives that point.
    """
    logs = {"feed": feed_actions(spark, tables_dir), "messenger": message_actions(spark, tables_dir)}
    latest = stored.groupBy("source").agg(F.max("bucket")).collect() if stored is not None else []
    for source, last in latest:
        since = F.lit((last + dt.timedelta(minutes=15)).isoformat(sep=" ")).cast("timestamp_ntz")
        logs[source] = logs[source].where(F.col("time") >= since)
    tail = _batch_slots(logs["feed"], logs["messenger"])
    if stored is not None:
        tail = tail.join(stored.select("source", "os", "bucket"), ["source", "os", "bucket"], "left_anti")
    return tail


def stream_slot_metrics(
    spark: SparkSession, tables_dir: str, root: str | None = None, lateness: str = "1 hour", close_at_end: bool = True
) -> DataFrame:
    """Runs the slot stream over the available input and returns every emitted bucket.

    ``root`` holds the checkpoint and the output table; rerunning with the same root resumes
    from the checkpoint. With ``close_at_end`` the buckets still open when a bounded input ends
    are closed from the rows after the last emitted bucket, each bucket still written once.
    """
    root = root or fresh_dir(spark, "slot-stream")
    out = f"{root}/slots"

    def write(batch: DataFrame, batch_id: str) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(spark, tables_dir, root, write, lateness)
    if close_at_end:
        tail = _tail(spark, tables_dir, _emitted(spark, out))
        tail.write.mode("overwrite").parquet(f"{out}/batch_id=end")
    stored = read_if_exists(spark, out)
    if stored is None:
        return _batch_slots(feed_actions(spark, tables_dir), message_actions(spark, tables_dir)).limit(0)
    return stored.select(*SLOT_COLUMNS)


def slot_long(slots: DataFrame) -> DataFrame:
    """Alert metrics of stored slot rows, in long form (os, bucket, metric, value)."""
    f = slots.where(F.col("source") == "feed").select(
        "os", "bucket", F.col("active_users").cast("double").alias("feed_users"),
        F.col("likes").cast("double").alias("likes"), F.col("views").cast("double").alias("views"),
        ratio("likes", "views").alias("ctr"),
    ).unpivot(["os", "bucket"], FEED_METRICS, "metric", "value")
    m = slots.where(F.col("source") == "messenger").select(
        "os", "bucket", F.col("active_users").cast("double").alias("message_users"),
        F.col("messages").cast("double").alias("messages"),
    ).unpivot(["os", "bucket"], MESSAGE_METRICS, "metric", "value")
    return f.unionByName(m)


def score_against_history(current: DataFrame, history: DataFrame, coef: float) -> DataFrame:
    """Scores emitted buckets against the stored same-slot values of the 14 previous days.

    Each new bucket is expanded to the 14 days before its own and joined on (os, metric, time-of-day
    slot, day), so the work follows the new buckets and not the history.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_slot", minute_of_day("bucket")).withColumn("_day", day_number(F.to_date("bucket")))

    cur = keyed(current).withColumn("_day", F.explode(F.sequence(F.col("_day") - 14, F.col("_day") - 1)))
    hist = keyed(history).select("os", "metric", "_slot", F.col("value").alias("_hvalue"), "_day")
    joined = cur.join(hist, ["os", "metric", "_slot", "_day"], "left")
    base = joined.groupBy("os", "metric", "bucket").agg(
        F.first("value").alias("value"),
        F.count("_hvalue").alias("n_baseline"),
        F.percentile("_hvalue", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    )
    q = base.select(
        "os", "metric", "bucket", "value", "n_baseline",
        F.when(F.col("n_baseline") > 0, F.col("_q")[0]).alias("q1"),
        F.when(F.col("n_baseline") > 0, F.col("_q")[1]).alias("q3"),
    )
    return with_bounds(q, coef)


def stream_alert_scoring(
    spark: SparkSession, tables_dir: str, root: str | None = None, coef: float = 1.5, lateness: str = "1 hour"
) -> DataFrame:
    """Streaming alerts: store each closed bucket, score it against the stored history, send alerts once.

    The history is stored by day, and a batch lists and reads just the days that its buckets are compared with.

    A bucket that the stream has not closed may still fill, so it is neither stored nor scored before
    a later run closes it. Returns every (os, metric, bucket) scored so far.
    """
    root = root or fresh_dir(spark, "alert-stream")
    history_path, scores_path, outbox = f"{root}/history", f"{root}/scores", f"{root}/outbox"

    def stored(days: set[dt.date], batch_id: str = "*") -> DataFrame:
        names = ",".join(d.isoformat() for d in sorted(days))
        return slot_long(spark.read.schema(SLOT_HISTORY_SCHEMA).parquet(f"{history_path}/day={{{names}}}/batch_id={batch_id}"))

    def handle(batch: DataFrame, batch_id: str) -> None:
        batch = batch.withColumn("day", F.to_date("bucket")).withColumn("batch_id", F.lit(batch_id)).persist()
        days = {r.day for r in batch.select("day").distinct().collect()}
        if days:
            write_partitions(batch, history_path, "day", "batch_id")
        batch.unpersist()
        if not days:
            return
        current = stored(days, batch_id)
        history = stored({d - dt.timedelta(days=back) for d in days for back in range(15)})
        scored = score_against_history(current, history, coef)
        scored.write.mode("overwrite").parquet(f"{scores_path}/batch_id={batch_id}")
        flagged = alert_messages(spark.read.parquet(f"{scores_path}/batch_id={batch_id}"))
        append_outbox(
            spark,
            flagged.select("message_key", F.lit("alert").alias("kind"),
                           F.date_format("bucket", "yyyy-MM-dd HH:mm:ss").alias("period"), "text"),
            outbox,
        )

    _run(spark, tables_dir, root, handle, lateness)
    scores = read_if_exists(spark, scores_path)
    return scores.select(*SCORE_COLUMNS) if scores is not None else None
