"""Audience jobs over distinct profile tuples: age groups, crosstabs and the slice-count export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import audience as ops
from feedlens.operators.activity import distinct_profiles
from feedlens.session import fresh_dir
from feedlens.sources.sinks import write_csv
from feedlens.sources.tables import feed_actions


def age_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile tuple with its right-closed age group label."""
    profiles = ops.with_age_group(distinct_profiles(feed_actions(spark, tables_dir)))
    return profiles.select("user_id", "age", "gender", "os", "source", "age_group")


def profile_crosstabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles by age group x gender and by OS x source."""
    return ops.profile_crosstabs(distinct_profiles(feed_actions(spark, tables_dir)))


def slice_counts_export(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Profiles per gender, OS and age group, also written as one CSV file with a header."""
    counts = ops.slice_counts(distinct_profiles(feed_actions(spark, tables_dir)))
    path = csv_path or fresh_dir(spark, "slice-counts")
    write_csv(counts, path)
    return spark.read.schema(counts.schema).option("header", True).csv(path)


# Reference SQL (DuckDB) for the jobs above.
_PROFILES = """
p AS (SELECT DISTINCT user_id, age, gender, os, source FROM feed_actions),
e AS (SELECT min(age) AS lo, max(age) AS hi FROM p),
a AS (SELECT p.*, CASE WHEN age IS NULL THEN NULL
                       WHEN age <= 18 THEN CAST(lo - 1 AS VARCHAR) || '-18'
                       WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '25-35' WHEN age <= 50 THEN '35-50'
                       ELSE '50-' || CAST(hi AS VARCHAR) END AS age_group
      FROM p, e)
"""

AGE_BUCKETS_SQL = f"WITH {_PROFILES} SELECT user_id, age, gender, os, source, age_group FROM a"

PROFILE_CROSSTABS_SQL = f"""
WITH {_PROFILES}
SELECT 'age_gender' AS crosstab, coalesce(age_group, 'unknown') AS row_value,
       CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS col_value, count(*) AS users
FROM a GROUP BY 1, 2, 3
UNION ALL
SELECT 'os_source', coalesce(os, 'unknown'), coalesce(source, 'unknown'), count(*) FROM a GROUP BY 1, 2, 3
"""

SLICE_COUNTS_EXPORT_SQL = f"""
WITH {_PROFILES}
SELECT 'gender' AS dimension, CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS slice, count(*) AS users FROM a GROUP BY 1, 2
UNION ALL SELECT 'os', coalesce(os, 'unknown'), count(*) FROM a GROUP BY 1, 2
UNION ALL SELECT 'age', coalesce(age_group, 'unknown'), count(*) FROM a GROUP BY 1, 2
"""
