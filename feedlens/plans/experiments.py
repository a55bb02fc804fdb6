"""Experiment jobs: unit tables, diagnostics, t and rank tests, A/A resampling and bootstrap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import experiments as ops
from feedlens.operators import scorecards
from feedlens.operators.profiling import clean_export, hash_split as hash_split_users, table_profile as profile_tables
from feedlens.plans.defaults import (
    AA_FIRST_DAY,
    AA_GROUP_A,
    AA_GROUP_B,
    AA_LAST_DAY,
    AA_REPLICATES,
    AA_SAMPLE_SIZE,
    AB_CONTROL,
    AB_TREATMENT,
    ALPHA,
    BOOTSTRAP_REPLICATES,
    EXPERIMENT_FIRST_DAY,
    EXPERIMENT_GROUPS,
    EXPERIMENT_LAST_DAY,
    LINEARIZED_CONTROL,
    LINEARIZED_PAIRS,
    SEED,
)
from feedlens.session import ensure_checkpoint_dir, fresh_dir
from feedlens.sources.tables import experiment_export, feed_actions, message_actions


def units(
    spark: SparkSession,
    tables_dir: str,
    groups: list[int] = EXPERIMENT_GROUPS,
    first_day: dt.date = EXPERIMENT_FIRST_DAY,
    last_day: dt.date = EXPERIMENT_LAST_DAY,
) -> DataFrame:
    return ops.experiment_user_metrics(feed_actions(spark, tables_dir), groups, first_day, last_day)


def saved_units(spark: SparkSession, tables_dir: str, groups: list[int] = EXPERIMENT_GROUPS) -> DataFrame:
    """The unit table of the experiment week, checkpointed for jobs that read it several times.

    It has one row per user and group, so saving it costs far less than scanning the week of
    feed rows again for every read.
    """
    ensure_checkpoint_dir(spark)
    return units(spark, tables_dir, groups).checkpoint(eager=True)


def _ab_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units(spark, tables_dir, [AB_CONTROL, AB_TREATMENT])


def _aa_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units(spark, tables_dir, [AA_GROUP_A, AA_GROUP_B], AA_FIRST_DAY, AA_LAST_DAY)


def experiment_user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes, views and CTR per group and user in the experiment week."""
    return units(spark, tables_dir)


def group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per experiment group and their shares."""
    return ops.group_sizes(units(spark, tables_dir))


def describe_by_group(spark: SparkSession, tables_dir: str, metrics: list[str] | None = None) -> DataFrame:
    """Summary statistics of CTR, likes and views for the A/B groups."""
    return ops.describe_by_group(_ab_units(spark, tables_dir), metrics or ["ctr", "likes", "views"])


def group_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-corrected skewness of per-user CTR for the A/B groups."""
    return ops.group_skewness(_ab_units(spark, tables_dir))


def shapiro_wilk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapiro-Wilk test of per-user CTR for the A/B groups."""
    return ops.shapiro_wilk(saved_units(spark, tables_dir, [AB_CONTROL, AB_TREATMENT]))


def metric_histogram(spark: SparkSession, tables_dir: str, metric: str = "ctr", bins: int = 50) -> DataFrame:
    """Histogram of a per-user metric for the A/B groups in shared bins."""
    return ops.histogram(_ab_units(spark, tables_dir), metric, bins)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of per-user CTR for the A/B groups."""
    return ops.box_stats(_ab_units(spark, tables_dir))


def low_exposure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with under 10 views per A/B group, by CTR below or above 0.2."""
    return ops.low_exposure_counts(_ab_units(spark, tables_dir))


def welch_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-tests of CTR and views between the A/B groups, in three alternatives."""
    return ops.welch_ttest(_ab_units(spark, tables_dir), AB_CONTROL, AB_TREATMENT, ["ctr", "views"])


def aa_welch_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of per-user CTR between the two A/A groups over the whole A/A week.

    The check made before resampling: with no treatment, the full groups should not differ.
    """
    return ops.welch_ttest(_aa_units(spark, tables_dir), AA_GROUP_A, AA_GROUP_B, ["ctr"])


def mann_whitney_u(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney tests of CTR and views between the A/B groups, in three alternatives."""
    return ops.mann_whitney_u(_ab_units(spark, tables_dir), AB_CONTROL, AB_TREATMENT, ["ctr", "views"])


def ab_ctr_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The A/B test of per-user CTR: Welch and Mann-Whitney, three alternatives each."""
    u = _ab_units(spark, tables_dir)
    welch = ops.welch_ttest(u, AB_CONTROL, AB_TREATMENT, ["ctr"]).select(
        F.lit("welch_t").alias("test"), "alternative", "n_a", "n_b", F.col("t").alias("statistic"), "p_value"
    )
    mw = ops.mann_whitney_u(u, AB_CONTROL, AB_TREATMENT, ["ctr"]).select(
        F.lit("mann_whitney").alias("test"), "alternative", "n_a", "n_b", F.col("u").alias("statistic"), "p_value"
    )
    return welch.unionByName(mw)


def global_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio-of-sums CTR per experiment group."""
    return ops.global_ctr(units(spark, tables_dir))


def group_subsample(spark: SparkSession, tables_dir: str, n: int = AA_SAMPLE_SIZE, seed: int = SEED, replicate: int = 0) -> DataFrame:
    """n users per A/A group chosen by seeded MD5 order."""
    return ops.group_subsample(_aa_units(spark, tables_dir), n, seed, replicate)


def aa_pvalues(
    spark: SparkSession, tables_dir: str, n: int = AA_SAMPLE_SIZE, replicates: int = AA_REPLICATES, seed: int = SEED
) -> DataFrame:
    """Welch p-values of many equal-size subsample pairs of the A/A groups."""
    return ops.aa_pvalues(_aa_units(spark, tables_dir), AA_GROUP_A, AA_GROUP_B, n, replicates, seed)


def aa_pvalue_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """The A/A p-values in equal bins over [0, 1]; p = 1 falls in the last bin."""
    p = aa_pvalues(spark, tables_dir).where(F.col("p_value").isNotNull())
    idx = F.least(F.floor(F.col("p_value") * bins).cast("int") + 1, F.lit(bins))
    counts = p.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) / bins).alias("lo"),
        (F.col("bin") / bins).alias("hi"),
        F.coalesce("count", F.lit(0).cast("long")).alias("count"),
    )


def aa_split_validation(
    spark: SparkSession, tables_dir: str, n: int = AA_SAMPLE_SIZE, replicates: int = AA_REPLICATES,
    seed: int = SEED, alpha: float = ALPHA,
) -> DataFrame:
    """Share of A/A p-values at or below alpha, with the group sizes and the verdict."""
    u = _aa_units(spark, tables_dir).where(F.col("ctr").isNotNull())
    pvalues = ops.aa_pvalues(u, AA_GROUP_A, AA_GROUP_B, n, replicates, seed)
    # Group sizes and the replicate verdicts come from one aggregate over both inputs.
    units_part = u.select("exp_group", F.lit(None).cast("double").alias("p_value"), F.lit(False).alias("_replicate"))
    tests_part = pvalues.select(F.lit(None).cast("int").alias("exp_group"), "p_value", F.lit(True).alias("_replicate"))
    both = units_part.unionByName(tests_part)
    stats = both.agg(
        F.count_if(~F.col("_replicate") & (F.col("exp_group") == AA_GROUP_A)).alias("users_a"),
        F.count_if(~F.col("_replicate") & (F.col("exp_group") == AA_GROUP_B)).alias("users_b"),
        F.count_if(F.col("_replicate")).alias("replicates"),
        F.avg(F.when(F.col("_replicate"), F.when(F.col("p_value") <= alpha, 1.0).otherwise(0.0))).alias("false_positive_rate"),
    )
    rate = F.col("false_positive_rate")
    return stats.select(
        "users_a", "users_b", "replicates", rate.alias("false_positive_rate"),
        F.sqrt(F.try_divide(rate * (1 - rate), F.col("replicates"))).alias("std_error"),
        (rate <= alpha).alias("passed"),
    )


def poisson_bootstrap(spark: SparkSession, tables_dir: str, replicates: int = BOOTSTRAP_REPLICATES, seed: int = SEED) -> DataFrame:
    """Poisson-bootstrap CTR of the A/B groups per replicate."""
    return ops.poisson_bootstrap(_ab_units(spark, tables_dir), [AB_CONTROL, AB_TREATMENT], replicates, seed)


def bootstrap_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control minus treatment bootstrap CTR per replicate."""
    return ops.bootstrap_diff(poisson_bootstrap(spark, tables_dir), AB_CONTROL, AB_TREATMENT)


def bootstrap_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Bootstrap CTRs of both groups in shared bins."""
    return ops.histogram(poisson_bootstrap(spark, tables_dir), "ctr", bins)


def bootstrap_diff_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Control minus treatment bootstrap CTR in equal bins, the data behind the difference plot."""
    return ops.histogram(bootstrap_diff(spark, tables_dir), "diff", bins, group_col=None)


def aa_ctr_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Per-user CTR of the two A/A groups in the A/A week, in bins shared by both groups."""
    return ops.histogram(_aa_units(spark, tables_dir), "ctr", bins)


def linearized_likes_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Per-user linearized likes of each control-treatment pair, in bins shared within the pair.

    Each pair is its own chart, so each gets its own range; rows carry the pair and the group.
    """
    unit_table = saved_units(spark, tables_dir)
    out = None
    for control, treatment in LINEARIZED_PAIRS:
        lin = ops.linearized_likes(unit_table, {control: control, treatment: control})
        hist = ops.histogram(lin, "linearized_likes", bins).select(
            F.lit(control).alias("control_group"), F.lit(treatment).alias("treatment_group"), "*"
        )
        out = hist if out is None else out.unionByName(hist)
    return out


def linearized_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user linearized likes against each unit's control group."""
    return ops.linearized_likes(units(spark, tables_dir), LINEARIZED_CONTROL).drop("ctr")


def linearized_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch tests of CTR and linearized likes for each control-treatment pair."""
    return ops.linearized_ttest(saved_units(spark, tables_dir), LINEARIZED_PAIRS)


def ab_prior_adjusted_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linearized likes of the experiment week, adjusted for each user's week before it: a test that sees smaller effects."""
    prior = units(spark, tables_dir, EXPERIMENT_GROUPS, AA_FIRST_DAY, AA_LAST_DAY)
    return ops.prior_adjusted_ttest(saved_units(spark, tables_dir), prior, LINEARIZED_PAIRS)


def always_valid_ab_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CTR of both pairs after each day of the experiment week, with p-values that may be read every day."""
    return ops.always_valid_test(feed_actions(spark, tables_dir), LINEARIZED_PAIRS, EXPERIMENT_FIRST_DAY, EXPERIMENT_LAST_DAY)


def ab_segment_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the new feed algorithm raised or lowered CTR: by gender, country, age group, OS and source."""
    feed = feed_actions(spark, tables_dir)
    return scorecards.segment_effects(feed, AB_CONTROL, AB_TREATMENT, EXPERIMENT_FIRST_DAY, EXPERIMENT_LAST_DAY)


def experiment_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each treatment changed how much users read, like, write and come back."""
    feed, messages = feed_actions(spark, tables_dir), message_actions(spark, tables_dir)
    users = scorecards.scorecard_units(feed, messages, EXPERIMENT_GROUPS, EXPERIMENT_FIRST_DAY, EXPERIMENT_LAST_DAY)
    return scorecards.scorecard(users, LINEARIZED_PAIRS, scorecards.SCORECARD_METRICS)


def hash_split(spark: SparkSession, tables_dir: str, salt: str = "exp2026", n: int = 5) -> DataFrame:
    """Salted MD5 group assignment of every feed user."""
    return hash_split_users(feed_actions(spark, tables_dir).select("user_id").distinct(), salt, n)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and non-null counts of every column of the three input tables."""
    return profile_tables(
        {
            "feed_actions": feed_actions(spark, tables_dir),
            "message_actions": message_actions(spark, tables_dir),
            "experiment_export": experiment_export(spark, tables_dir),
        }
    )


def experiment_export_ingest(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Clean units of the experiment export; rejected rows are written to a quarantine table."""
    clean, quarantine = clean_export(experiment_export(spark, tables_dir))
    quarantine.write.mode("overwrite").parquet(quarantine_path or fresh_dir(spark, "export-quarantine"))
    return clean


def export_ab_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sided Welch and Mann-Whitney tests of CTR, groups 1 vs 2, on the exported units."""
    clean, _ = clean_export(experiment_export(spark, tables_dir))
    welch = ops.welch_ttest(clean, AB_CONTROL, AB_TREATMENT, ["ctr"], ["two-sided"]).select(
        F.lit("welch_t").alias("test"), "n_a", "n_b", F.col("t").alias("statistic"), "p_value"
    )
    mw = ops.mann_whitney_u(clean, AB_CONTROL, AB_TREATMENT, ["ctr"], ["two-sided"]).select(
        F.lit("mann_whitney").alias("test"), "n_a", "n_b", F.col("u").alias("statistic"), "p_value"
    )
    return welch.unionByName(mw)


# Reference SQL (DuckDB) for the jobs above at their default parameters.
_UNITS = """
SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions WHERE exp_group IN ({groups}) AND CAST(time AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'
GROUP BY exp_group, user_id
"""
_ALL_UNITS = _UNITS.format(groups="0, 1, 2, 3", first="2025-12-01", last="2025-12-07")
_AB_UNITS = _UNITS.format(groups="1, 2", first="2025-12-01", last="2025-12-07")
_AA_UNITS = _UNITS.format(groups="2, 3", first="2025-11-24", last="2025-11-30")

EXPERIMENT_USER_METRICS_SQL = _ALL_UNITS

GROUP_SIZES_SQL = f"""
SELECT exp_group, count(*) AS users, count(*) / sum(count(*)) OVER () AS share FROM ({_ALL_UNITS}) GROUP BY exp_group
"""

DESCRIBE_BY_GROUP_SQL = f"""
WITH u AS ({_AB_UNITS}),
long AS (SELECT exp_group, 'ctr' AS metric, ctr AS value FROM u
         UNION ALL SELECT exp_group, 'likes', CAST(likes AS DOUBLE) FROM u
         UNION ALL SELECT exp_group, 'views', CAST(views AS DOUBLE) FROM u)
SELECT exp_group, metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY exp_group, metric
"""

GROUP_SKEWNESS_SQL = f"""
WITH u AS (SELECT exp_group, ctr FROM ({_AB_UNITS}) WHERE ctr IS NOT NULL),
m AS (SELECT exp_group, count(*) AS n, avg(ctr) AS mu FROM u GROUP BY exp_group),
c AS (SELECT u.exp_group, n, avg(power(ctr - mu, 2)) AS m2, avg(power(ctr - mu, 3)) AS m3
      FROM u JOIN m USING (exp_group) GROUP BY u.exp_group, n)
SELECT exp_group, n,
       CASE WHEN n >= 3 AND m2 > 0 THEN sqrt(n * (n - 1)) / (n - 2) * m3 / power(m2, 1.5) END AS skewness
FROM c
"""

METRIC_HISTOGRAM_SQL = f"""
WITH u AS (SELECT exp_group, ctr AS v FROM ({_AB_UNITS})),
r AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM u),
b AS (SELECT exp_group, CASE WHEN hi0 = lo0 THEN 1 ELSE least(CAST(floor((v - lo0) / ((hi0 - lo0) / 50)) AS INTEGER) + 1, 50) END AS bin
      FROM u, r WHERE v IS NOT NULL),
g AS (SELECT DISTINCT exp_group FROM u),
k AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT g.exp_group, k.bin, lo0 + (k.bin - 1) * (hi0 - lo0) / 50 AS lo,
       CASE WHEN k.bin = 50 THEN hi0 ELSE lo0 + k.bin * (hi0 - lo0) / 50 END AS hi,
       (SELECT count(*) FROM b WHERE b.exp_group = g.exp_group AND b.bin = k.bin) AS count
FROM g, k, r
"""

BOX_STATS_SQL = f"""
WITH u AS (SELECT exp_group, ctr AS v FROM ({_AB_UNITS}) WHERE ctr IS NOT NULL),
q AS (SELECT exp_group, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM u GROUP BY exp_group)
SELECT exp_group, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM u JOIN q USING (exp_group) GROUP BY exp_group, q1, median, q3
"""

LOW_EXPOSURE_COUNTS_SQL = f"""
SELECT exp_group, count(*) FILTER (WHERE views < 10) AS low_views,
       count(*) FILTER (WHERE views < 10 AND ctr < 0.2) AS low_ctr,
       count(*) FILTER (WHERE views < 10 AND ctr > 0.2) AS high_ctr
FROM ({_AB_UNITS}) GROUP BY exp_group
"""

GLOBAL_CTR_SQL = f"""
SELECT exp_group, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       sum(likes) / NULLIF(sum(views), 0) AS ctr
FROM ({_ALL_UNITS}) GROUP BY exp_group
"""

GROUP_SUBSAMPLE_SQL = f"""
WITH u AS ({_AA_UNITS}),
h AS (SELECT *, row_number() OVER (PARTITION BY exp_group
        ORDER BY ('0x' || substr(md5('42-0-' || CAST(user_id AS VARCHAR)), 1, 8))::UBIGINT, user_id) AS rn FROM u)
SELECT exp_group, user_id, likes, views, ctr FROM h WHERE rn <= 500
"""

# Poisson(1) weight: the number of k in 0..12 with P(X <= k) at or below u.
POISSON_BOOTSTRAP_SQL = f"""
WITH u AS ({_AB_UNITS}),
cdf AS (SELECT k, sum(exp(-1) / factorial(CAST(k AS INTEGER))) OVER (ORDER BY k) AS p FROM range(0, 13) t(k)),
r AS (SELECT range AS replicate FROM range(0, 1000)),
d AS (SELECT r.replicate, u.exp_group, u.likes, u.views,
             ('0x' || substr(md5('42-' || CAST(r.replicate AS VARCHAR) || '-' || CAST(u.user_id AS VARCHAR)), 1, 8))::UBIGINT
               / 4294967296.0 AS x
      FROM u, r),
w AS (SELECT replicate, exp_group, likes, views, (SELECT count(*) FROM cdf WHERE cdf.p <= d.x) AS w FROM d)
SELECT replicate, exp_group, sum(w * likes) / NULLIF(sum(w * views), 0) AS ctr FROM w GROUP BY replicate, exp_group
"""

BOOTSTRAP_DIFF_SQL = f"""
WITH b AS ({POISSON_BOOTSTRAP_SQL})
SELECT replicate, max(ctr) FILTER (WHERE exp_group = 1) AS ctr_a, max(ctr) FILTER (WHERE exp_group = 2) AS ctr_b,
       max(ctr) FILTER (WHERE exp_group = 1) - max(ctr) FILTER (WHERE exp_group = 2) AS diff
FROM b GROUP BY replicate
"""

LINEARIZED_LIKES_SQL = f"""
WITH u AS ({_ALL_UNITS}),
g AS (SELECT exp_group, sum(likes) / NULLIF(sum(views), 0) AS ctr FROM u GROUP BY exp_group),
m AS (SELECT * FROM (VALUES (0, 0), (3, 0), (1, 1), (2, 1)) t(exp_group, control_group))
SELECT u.exp_group, u.user_id, u.likes, u.views, g.ctr AS control_ctr, u.likes - g.ctr * u.views AS linearized_likes
FROM u JOIN m USING (exp_group) LEFT JOIN g ON g.exp_group = m.control_group
"""

ALWAYS_VALID_AB_TEST_SQL = """
WITH d AS (SELECT CAST(generate_series AS DATE) AS look_date FROM generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2025-12-07', INTERVAL 1 DAY)),
u AS (SELECT look_date, exp_group, user_id, count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
      FROM d JOIN feed_actions ON CAST(time AS DATE) BETWEEN DATE '2025-12-01' AND look_date GROUP BY ALL),
g AS (SELECT look_date, exp_group, count(ctr) AS n, avg(ctr) AS m, var_samp(ctr) AS v FROM u GROUP BY ALL),
p AS (SELECT * FROM (VALUES (0, 3), (1, 2)) t(control_group, treatment_group)),
j AS (SELECT control_group, treatment_group, d.look_date, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, a.m - b.m AS diff,
             CASE WHEN a.n >= 2 AND b.n >= 2 THEN nullif(a.v / a.n + b.v / b.n, 0) END AS v, 0.0025 AS t
      FROM p CROSS JOIN d LEFT JOIN g a ON a.look_date = d.look_date AND a.exp_group = control_group
      LEFT JOIN g b ON b.look_date = d.look_date AND b.exp_group = treatment_group)
SELECT control_group, treatment_group, look_date, n_a, n_b, diff,
       least(1.0, min(sqrt((v + t) / v) * exp(-t * diff * diff / (2 * v * (v + t)))) OVER (PARTITION BY control_group ORDER BY look_date)) AS p_value,
       diff - sqrt(2 * v * (v + t) / t * ln(sqrt((v + t) / v) / 0.05)) AS ci_low,
       diff + sqrt(2 * v * (v + t) / t * ln(sqrt((v + t) / v) / 0.05)) AS ci_high
FROM j
"""

HASH_SPLIT_SQL = """
WITH u AS (SELECT DISTINCT user_id, md5(CAST(user_id AS VARCHAR) || '-exp2026') AS h FROM feed_actions),
w AS (SELECT user_id, ('0x' || substr(h, 1, 8))::UBIGINT AS w0, ('0x' || substr(h, 9, 8))::UBIGINT AS w1,
             ('0x' || substr(h, 17, 8))::UBIGINT AS w2, ('0x' || substr(h, 25, 8))::UBIGINT AS w3 FROM u)
SELECT user_id, CAST(((((((w0 % 5) * 4294967296 + w1) % 5) * 4294967296 + w2) % 5) * 4294967296 + w3) % 5 AS INTEGER)
       AS assigned_group
FROM w
"""

EXPERIMENT_EXPORT_INGEST_SQL = """
WITH bad_key AS (
  SELECT exp_group, user_id FROM experiment_export GROUP BY exp_group, user_id
  HAVING count(DISTINCT (likes, views)) > 1)
SELECT DISTINCT e.exp_group, e.user_id, e.likes, e.views, e.likes / NULLIF(e.views, 0) AS ctr
FROM experiment_export e
WHERE e.likes >= 0 AND e.views >= 0 AND NOT (e.likes > 0 AND e.views = 0)
  AND NOT EXISTS (SELECT 1 FROM bad_key b WHERE b.exp_group = e.exp_group AND b.user_id = e.user_id)
"""


def _histogram_sql(values: str, bins: int, grouped: bool = True) -> str:
    """Shared-bin histogram of ``values`` (columns exp_group, v; or v alone when not grouped)."""
    g = "exp_group" if grouped else "0 AS exp_group"
    out = "g.exp_group, " if grouped else ""
    return f"""
WITH u AS (SELECT {g}, v FROM ({values})),
r AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM u),
b AS (SELECT exp_group, CASE WHEN hi0 = lo0 THEN 1
                             ELSE least(CAST(floor((v - lo0) / ((hi0 - lo0) / {bins})) AS INTEGER) + 1, {bins}) END AS bin
      FROM u, r WHERE v IS NOT NULL),
g AS (SELECT DISTINCT exp_group FROM u),
k AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins} + 1))
SELECT {out}k.bin, CASE WHEN hi0 = lo0 THEN lo0 ELSE lo0 + (k.bin - 1) * (hi0 - lo0) / {bins} END AS lo,
       CASE WHEN hi0 = lo0 OR k.bin = {bins} THEN hi0 ELSE lo0 + k.bin * (hi0 - lo0) / {bins} END AS hi,
       (SELECT count(*) FROM b WHERE b.exp_group = g.exp_group AND b.bin = k.bin) AS count
FROM g, k, r WHERE lo0 IS NOT NULL AND (hi0 > lo0 OR k.bin = 1)
"""


BOOTSTRAP_DIFF_HISTOGRAM_SQL = _histogram_sql(f"SELECT diff AS v FROM ({BOOTSTRAP_DIFF_SQL})", 50, grouped=False)

AA_CTR_HISTOGRAM_SQL = _histogram_sql(f"SELECT exp_group, ctr AS v FROM ({_AA_UNITS})", 50)

LINEARIZED_LIKES_HISTOGRAM_SQL = " UNION ALL ".join(
    f"SELECT {c} AS control_group, {t} AS treatment_group, * FROM ("
    + _histogram_sql(f"SELECT exp_group, linearized_likes AS v FROM ({LINEARIZED_LIKES_SQL}) WHERE exp_group IN ({c}, {t})", 50)
    + ")"
    for c, t in LINEARIZED_PAIRS
)
