"""Distributed ranks and exact quantiles without putting a whole group in one task.

A window partitioned only by experiment group would send every user of the group to a single
task. Instead, rows are first collapsed to distinct values with counts (so a value shared by a
third of all users is one row), range-partitioned on (keys, value) so each task holds a slice of
the order, summed within each slice, and shifted by the totals of the earlier slices. The slice
totals table has one row per (slice, key): its size is bounded by the partition count times the
number of keys, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import ensure_checkpoint_dir


def value_counts(df: DataFrame, keys: list[str], value: str, weights: dict[str, Column] | None = None) -> DataFrame:
    """Distinct (keys, value) with a count column ``cnt`` (or the given weighted counts); nulls dropped."""
    weights = weights or {"cnt": F.count(F.lit(1))}
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        *[agg.cast("long").alias(name) for name, agg in weights.items()]
    )


def prefix_sums(df: DataFrame, keys: list[str], order: str, weights: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``<w>_below``: the sum of w over rows of the same keys with a smaller ``order`` value.

    ``df`` must be unique on (keys, order). The range-partitioned slices are checkpointed so the
    per-slice sums and the slice totals read the same partition assignment even after a retry.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = keys or ["_all"]
    base = df if keys else df.withColumn("_all", F.lit(0))
    sliced = (
        base.repartitionByRange(parts, *key_cols, order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_slice", *key_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.select(
        "*", *[F.coalesce(F.sum(w).over(local), F.lit(0)).cast("long").alias(f"_{w}_local") for w in weights]
    )
    totals = sliced.groupBy("_slice", *key_cols).agg(*[F.sum(w).cast("long").alias(f"_{w}_total") for w in weights])
    earlier = Window.partitionBy(*key_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        *key_cols,
        *[F.coalesce(F.sum(f"_{w}_total").over(earlier), F.lit(0)).cast("long").alias(f"_{w}_offset") for w in weights],
    )
    joined = within.join(F.broadcast(offsets), ["_slice", *key_cols])
    out = joined.select(
        *df.columns, *[(F.col(f"_{w}_offset") + F.col(f"_{w}_local")).alias(f"{w}_below") for w in weights]
    )
    return out


def ranked_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value, cnt, cnt_below): each distinct value with its count and the count of smaller values."""
    return prefix_sums(value_counts(df, keys, value), keys, value, ["cnt"])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per key with linear interpolation at position p(n-1) (NumPy's default).

    Returns keys, ``n`` and one column per entry of ``probs``.
    """
    ranked = ranked_values(df, keys, value)
    sizes = ranked.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    joined = ranked.join(sizes, keys)

    def value_at(k: Column) -> Column:
        return F.max(F.when((F.col("cnt_below") <= k) & (k < F.col("cnt_below") + F.col("cnt")), F.col(value)))

    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        aggs.append(value_at(F.floor(pos)).alias(f"_{name}_lo"))
        aggs.append(value_at(F.ceil(pos)).alias(f"_{name}_hi"))
    picked = joined.groupBy(*keys, "n").agg(*aggs)
    return picked.select(
        *keys,
        "n",
        *[
            (
                F.col(f"_{name}_lo")
                + (F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1)))
                * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))
            )
            .cast("double")
            .alias(name)
            for name, p in probs.items()
        ],
    )
