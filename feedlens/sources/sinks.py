"""Idempotent sinks: date-partitioned tables, an outbox that sends each message once, CSV exports.

Every sink can be rerun for the same input without adding rows, so a retried task or a rerun job
never duplicates output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedlens.sources.schemas import OUTBOX_SCHEMA


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Creates the table if absent and replaces exactly the partitions present in ``df``, by default those of event_date.

    Dynamic partition overwrite leaves every other partition's files untouched, so a rerun for
    the same day replaces that day and adds no rows.
    """
    partition_cols = partition_cols or ("event_date",)
    (
        df.repartition(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_outbox(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Appends messages whose ``message_key`` is not in the outbox yet.

    ``messages`` needs the outbox columns (message_key, kind, period, text). Keys already present
    are skipped with a left anti join, so a rerun sends nothing twice.
    """
    rows = messages.select(*[F.col(f.name).cast(f.dataType) for f in OUTBOX_SCHEMA.fields]).dropDuplicates(["message_key"])
    existing = read_if_exists(spark, path, OUTBOX_SCHEMA)
    if existing is not None:
        rows = rows.join(existing.select("message_key"), "message_key", "left_anti")
    rows.write.mode("append").parquet(path)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox table, empty when nothing was sent yet."""
    existing = read_if_exists(spark, path, OUTBOX_SCHEMA)
    return existing if existing is not None else spark.createDataFrame([], OUTBOX_SCHEMA)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a small result as one CSV file with a header inside folder ``path``.

    Only for results whose size is bounded by their keys (slice counts), never for event data.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
