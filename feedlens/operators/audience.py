"""Audience slices over profile tuples: age groups, slice counts and crosstabs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import age_group, gender_label, null_as_unknown


def with_age_group(profiles: DataFrame) -> DataFrame:
    """Adds age_group with edges from the youngest and oldest age over all profiles.

    The two extremes come from scalar subqueries, evaluated once and inlined as literals.
    """
    min_age = profiles.select(F.min("age")).scalar()
    max_age = profiles.select(F.max("age")).scalar()
    return profiles.withColumn("age_group", age_group("age", min_age, max_age))


def slice_counts(profiles: DataFrame) -> DataFrame:
    """Profiles per gender label, per OS and per age group; null OS or age is 'unknown'."""
    labelled = with_age_group(profiles).select(
        gender_label("gender").alias("gender"), null_as_unknown("os").alias("os"), null_as_unknown("age_group").alias("age")
    )
    grouped = labelled.groupingSets([["gender"], ["os"], ["age"]], "gender", "os", "age").agg(
        F.count(F.lit(1)).alias("users"), F.grouping("gender").alias("_gg"), F.grouping("os").alias("_go")
    )
    dimension = F.when(F.col("_gg") == 0, "gender").when(F.col("_go") == 0, "os").otherwise("age")
    value = F.when(F.col("_gg") == 0, F.col("gender")).when(F.col("_go") == 0, F.col("os")).otherwise(F.col("age"))
    return grouped.select(dimension.alias("dimension"), value.alias("slice"), "users")


def profile_crosstabs(profiles: DataFrame) -> DataFrame:
    """Profile counts by (age group, gender label) and by (OS, source), stacked."""
    labelled = with_age_group(profiles).select(
        null_as_unknown("age_group").alias("age_group"),
        F.when(F.col("gender") == 0, "female").otherwise("male").alias("gender"),
        null_as_unknown("os").alias("os"),
        null_as_unknown("source").alias("source"),
    )
    grouped = labelled.groupingSets([["age_group", "gender"], ["os", "source"]], "age_group", "gender", "os", "source").agg(
        F.count(F.lit(1)).alias("users"), F.grouping("age_group").alias("_ga")
    )
    is_age = F.col("_ga") == 0
    return grouped.select(
        F.when(is_age, "age_gender").otherwise("os_source").alias("crosstab"),
        F.when(is_age, F.col("age_group")).otherwise(F.col("os")).alias("row_value"),
        F.when(is_age, F.col("gender")).otherwise(F.col("source")).alias("col_value"),
        "users",
    )
