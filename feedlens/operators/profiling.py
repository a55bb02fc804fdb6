"""Load checks and ingest: table profiles, export cleaning with quarantine, and hash splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import ratio
from feedlens.functions.hashing import md5_mod


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and non-null count of every column of every table, one aggregate per table."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
        long = counts.unpivot(["_rows"], cols, "column_name", "non_null")
        types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        part = long.select(
            F.lit(name).alias("table_name"), "column_name", types[F.col("column_name")].alias("type"),
            F.col("_rows").alias("rows"), "non_null",
        )
        out = part if out is None else out.unionByName(part)
    return out


EXPORT_KEY = ["exp_group", "user_id"]


def clean_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits an experiment export into usable units and quarantined rows with a reason.

    A row is quarantined when likes or views are missing or negative, when it has likes but no
    views, or when its (exp_group, user_id) carries conflicting values in another row. Repeated
    rows with equal values collapse into one unit; CTR is recomputed, null at 0 views.
    """
    rows = export.drop("row_index").select(*EXPORT_KEY, "likes", "views", F.col("ctr").alias("exported_ctr"))
    reason = (
        F.when(F.col("exp_group").isNull() | F.col("user_id").isNull(), "missing key")
        .when(F.col("likes").isNull() | F.col("views").isNull(), "missing counts")
        .when((F.col("likes") < 0) | (F.col("views") < 0), "negative counts")
        .when((F.col("likes") > 0) & (F.col("views") == 0), "likes without views")
    )
    checked = rows.withColumn("reason", reason)
    variants = checked.groupBy(*EXPORT_KEY).agg(
        F.count_distinct(F.struct(F.col("likes"), F.col("views"))).alias("_variants"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("likes").isNull() | F.col("views").isNull()).alias("_null_rows"),
    )
    conflicting = variants.where((F.col("_variants") > 1) | ((F.col("_null_rows") > 0) & (F.col("_null_rows") < F.col("_rows"))))
    flagged = checked.join(conflicting.select(*EXPORT_KEY, F.lit(True).alias("_conflict")), EXPORT_KEY, "left")
    final_reason = F.coalesce(F.col("reason"), F.when(F.col("_conflict"), F.lit("conflicting values")))
    marked = flagged.withColumn("reason", final_reason).drop("_conflict")
    quarantine = marked.where(F.col("reason").isNotNull())
    units = (
        marked.where(F.col("reason").isNull())
        .select(*EXPORT_KEY, "likes", "views")
        .distinct()
        .select(*EXPORT_KEY, "likes", "views", ratio("likes", "views").alias("ctr"))
    )
    return units, quarantine


def hash_split(users: DataFrame, salt: str, n: int) -> DataFrame:
    """Assigns each user to group md5('<user_id>-<salt>') mod n, using the whole 128-bit digest."""
    text = F.concat(F.col("user_id").cast("string"), F.lit("-" + salt))
    return users.select("user_id", md5_mod(text, n).alias("assigned_group"))
