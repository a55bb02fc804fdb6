"""Experiment analysis over a per-user unit table (exp_group, user_id, likes, views, ctr).

Every statistic is an aggregate over the unit table, so no sample is collected to the driver and
no group is sorted inside one task: moments come from partial aggregation, ranks from
``feedlens.operators.ranking``, and resampling from seeded hashes of (seed, replicate, user).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, event_date, lit_date, ratio
from feedlens.functions.hashing import TWO_POW_32, hex_threshold, md5_prefix_hex, md5_uniform
from feedlens.functions.stats import normal_ppf, normal_sf, poisson_weight, poly, t_pvalue
from feedlens.operators.ranking import exact_quantiles, prefix_sums, value_counts
from feedlens.session import ensure_checkpoint_dir

ALTERNATIVES = ["two-sided", "less", "greater"]


def experiment_user_metrics(
    feed: DataFrame, groups: list[int], first_day: dt.date | str, last_day: dt.date | str
) -> DataFrame:
    """Likes, views and CTR per group and user in an inclusive date window (CTR null at 0 views)."""
    rows = feed.where(F.col("exp_group").isin(groups) & event_date("time").between(lit_date(first_day), lit_date(last_day)))
    units = rows.groupBy("exp_group", "user_id").agg(count_action("like").alias("likes"), count_action("view").alias("views"))
    return units.select("exp_group", "user_id", "likes", "views", ratio("likes", "views").alias("ctr"))


def group_sizes(units: DataFrame) -> DataFrame:
    """Users per group and each group's share of all listed users."""
    sizes = units.groupBy("exp_group").agg(F.count(F.lit(1)).alias("users"))
    total = units.select(F.count(F.lit(1))).scalar()
    return sizes.select("exp_group", "users", ratio(F.col("users"), total).alias("share"))


def long_metrics(units: DataFrame, metrics: list[str], keys: list[str] | None = None, keep_nulls: bool = False) -> DataFrame:
    """(keys, exp_group, user_id, metric, value) with value as double, nulls dropped unless ``keep_nulls``."""
    keys = keys or []
    ids = [c for c in [*keys, "exp_group", "user_id"] if c in units.columns]
    long = units.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(ids, metrics, "metric", "value")
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def describe_by_group(units: DataFrame, metrics: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and max per group and metric.

    A group without values has a row with count 0 and nulls.
    """
    long = long_metrics(units, metrics)
    keys = ["exp_group", "metric"]
    moments = long_metrics(units, metrics, keep_nulls=True).groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long, keys, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    joined = moments.join(F.broadcast(quartiles.drop("n")), keys, "left")  # a row for each group and metric
    return joined.select(
        *keys,
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def group_skewness(units: DataFrame, metric: str = "ctr") -> DataFrame:
    """Bias-corrected sample skewness sqrt(n(n-1))/(n-2) * m3/m2^1.5 per group; null for fewer than 3 values."""
    stats = units.groupBy("exp_group").agg(
        F.count(metric).alias("n"), F.skewness(metric).alias("g1"), F.var_pop(metric).alias("m2")
    )
    n = F.col("n").cast("double")
    corrected = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    return stats.select(
        "exp_group", "n", F.when((F.col("n") >= 3) & (F.col("m2") > 0), corrected).alias("skewness")
    )


# Royston (1992): polynomial corrections of the two largest Shapiro-Wilk coefficients (in 1/sqrt(n)),
# and of the mean and log standard deviation of the normalised statistic.
_SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SW_SMALL_MU = (0.5440, -0.39978, 0.025054, -6.714e-4)
_SW_SMALL_SIGMA = (1.3822, -0.77857, 0.062767, -0.0020322)
_SW_LARGE_MU = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SW_LARGE_SIGMA = (-0.4803, -0.082676, 0.0030302)
_SW_GAMMA = (-2.273, 0.459)
_SW_CHUNK = 4096


def shapiro_wilk(units: DataFrame, metric: str = "ctr", max_calibrated: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (Royston's approximation, as in common libraries).

    Ranks come from distributed prefix sums over distinct values; each value's rank range is
    split into chunks that are spread over tasks before the normal scores are evaluated, so a
    heavily tied value does not land in one task. Equal values throughout give W = 1, as in common libraries.
    A group without values has a row with n = 0 and nulls.
    """
    values = units.select("exp_group", F.col(metric).cast("double").alias("x"))
    spread = values.groupBy("exp_group").agg(
        F.count("x").alias("n"), (F.var_pop("x") * F.count("x")).alias("ss")
    )
    ranked = prefix_sums(value_counts(values.where(F.col("x").isNotNull()), ["exp_group"], "x"), ["exp_group"], "x", ["cnt"])
    ranked = ranked.join(F.broadcast(spread.select("exp_group", "n")), "exp_group")  # a row for each group
    lo = F.col("cnt_below") + 1
    chunks = ranked.select(
        "exp_group", "n", "x", lo.alias("lo"), (F.col("cnt_below") + F.col("cnt")).alias("hi")
    ).select(
        "exp_group", "n", "x", "lo", "hi",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("hi") - F.col("lo")) / _SW_CHUNK).cast("long"))).alias("c"),
    ).select("exp_group", "n", "x", "hi", (F.col("lo") + F.col("c") * _SW_CHUNK).alias("c_lo"))
    # Hashing on the chunk key spreads chunks evenly and gives every retry the same assignment.
    chunks = chunks.repartition(int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")), "exp_group", "x", "c_lo")
    ranks = chunks.select(
        "exp_group", "n", "x",
        F.explode(F.sequence(F.col("c_lo"), F.least(F.col("hi"), F.col("c_lo") + (_SW_CHUNK - 1)))).alias("i"),
    )
    n_d = F.col("n").cast("double")
    scores = ranks.select(
        "exp_group", "n", "x", "i", normal_ppf((F.col("i") - 0.375) / (n_d + 0.25)).alias("m")
    )
    m = F.col("m")
    k = F.when(F.col("n") > 5, 2).otherwise(1)
    middle = (F.col("i") > k) & (F.col("i") <= F.col("n") - k)
    sums = scores.groupBy("exp_group", "n").agg(
        F.sum(m * m).alias("mm"),
        F.sum(F.when(middle, m * F.col("x")).otherwise(0.0)).alias("s_mid"),
        F.max(F.when(F.col("i") == 1, F.col("x"))).alias("x1"),
        F.max(F.when(F.col("i") == 2, F.col("x"))).alias("x2"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("x"))).alias("xn1"),
        F.max(F.when(F.col("i") == F.col("n"), F.col("x"))).alias("xn"),
    )
    sums = sums.drop("n").join(spread, "exp_group", "right").select(
        "*",
        normal_ppf((n_d - 0.375) / (n_d + 0.25)).alias("mn"),
        normal_ppf((n_d - 1.375) / (n_d + 0.25)).alias("mn1"),
    )
    u = F.try_divide(F.lit(1.0), F.sqrt(n_d))
    mn, mn1 = F.col("mn"), F.col("mn1")
    coefs = sums.select(
        "*",
        (F.try_divide(mn, F.sqrt(F.col("mm"))) + poly(u, _SW_C1)).alias("an"),
        (F.try_divide(mn1, F.sqrt(F.col("mm"))) + poly(u, _SW_C2)).alias("an1"),
    )
    an, an1 = F.col("an"), F.col("an1")
    phi_big = F.try_divide(F.col("mm") - 2 * mn * mn - 2 * mn1 * mn1, 1 - 2 * an * an - 2 * an1 * an1)
    phi_small = F.try_divide(F.col("mm") - 2 * mn * mn, 1 - 2 * an * an)
    s_big = F.try_divide(F.col("s_mid"), F.sqrt(phi_big)) + an * (F.col("xn") - F.col("x1")) + an1 * (F.col("xn1") - F.col("x2"))
    s_small = F.try_divide(F.col("s_mid"), F.sqrt(phi_small)) + an * (F.col("xn") - F.col("x1"))
    s = F.when(F.col("n") > 5, s_big).otherwise(s_small)
    w_raw = F.when((F.col("ss") > 0) & (F.col("n") >= 4), s * s / F.col("ss"))
    scored = coefs.select("exp_group", "n", F.least(w_raw, F.lit(1.0)).alias("w"))
    w = F.col("w")
    log1mw = F.log(1.0 - w)
    gamma = poly(n_d, _SW_GAMMA)
    z_small = (-F.log(gamma - log1mw) - poly(n_d, _SW_SMALL_MU)) / F.exp(poly(n_d, _SW_SMALL_SIGMA))
    ln_n = F.log(n_d)
    z_large = (log1mw - poly(ln_n, _SW_LARGE_MU)) / F.exp(poly(ln_n, _SW_LARGE_SIGMA))
    p_small = F.when(log1mw >= gamma, F.lit(1e-99)).otherwise(normal_sf(z_small))
    p = F.when(w >= 1.0, F.lit(1.0)).when(F.col("n") <= 11, p_small).otherwise(normal_sf(z_large))
    valid = F.col("n") >= 4
    return scored.select(
        "exp_group",
        "n",
        F.when(valid, w).alias("w"),
        F.when(valid & w.isNotNull(), p).alias("p_value"),
        (F.col("n") <= max_calibrated).alias("calibrated"),
    )


def histogram(df: DataFrame, value: str, bins: int, group_col: str | None = "exp_group") -> DataFrame:
    """Equal-width bins shared by all groups, from the overall minimum to the maximum.

    Bin k covers [lo0 + (k-1)w, lo0 + kw); the maximum falls in the last bin; when all values are
    equal there is one bin. Every (group, bin) appears, empty bins with count 0. With
    ``group_col=None`` the whole input is one series and the output has no group column.
    """
    key = group_col or "_series"
    source = df if group_col else df.withColumn(key, F.lit(0))
    # The input (often a bootstrap or a unit table) is computed once; nulls stay so that a group
    # without values still gets its empty bins.
    ensure_checkpoint_dir(df.sparkSession)
    saved = source.select(key, F.col(value).cast("double").alias("v")).checkpoint(eager=True)
    values = saved.where(F.col("v").isNotNull())
    # The range is one global aggregate row, read once so the bins enter the plan as literals.
    lo0, hi0 = values.agg(F.min("v"), F.max("v")).first()
    lo0, hi0 = F.lit(lo0).cast("double"), F.lit(hi0).cast("double")
    width = (hi0 - lo0) / bins
    nbins = F.when(hi0 == lo0, F.lit(1)).otherwise(F.lit(bins))
    idx = F.when(hi0 == lo0, F.lit(1)).otherwise(F.least(F.floor((F.col("v") - lo0) / width).cast("int") + 1, F.lit(bins)))
    counts = values.groupBy(key, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = (
        saved.select(key).distinct()
        .where(lo0.isNotNull())
        .select(key, F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    )
    lo = F.when(hi0 == lo0, lo0).otherwise(lo0 + (F.col("bin") - 1) * width)
    hi = F.when(hi0 == lo0, hi0).otherwise(F.when(F.col("bin") == bins, hi0).otherwise(lo0 + F.col("bin") * width))
    out = grid.join(counts, [key, "bin"], "left").select(
        key, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
        F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"),
    )
    return out if group_col else out.drop(key)


def box_stats(units: DataFrame, metric: str = "ctr", whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within whisker*IQR, and the outlier count per group.

    A group without values has a row of nulls and no outliers.
    """
    values = units.select("exp_group", F.col(metric).cast("double").alias("v"))
    q = exact_quantiles(values.where(F.col("v").isNotNull()), ["exp_group"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    limits = q.select(
        "exp_group", "q1", "median", "q3",
        (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("lo_lim"),
        (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("hi_lim"),
    )
    joined = values.join(F.broadcast(limits), "exp_group", "left")  # a row for each group
    return joined.groupBy("exp_group", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("lo_lim"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi_lim"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo_lim")) | (F.col("v") > F.col("hi_lim"))).alias("outliers"),
    )


def low_exposure_counts(units: DataFrame, min_views: int = 10, cut: float = 0.2) -> DataFrame:
    """Units with under ``min_views`` views per group, split by CTR below or above ``cut``."""
    low = F.col("views") < min_views
    return units.groupBy("exp_group").agg(
        F.count_if(low).alias("low_views"),
        F.count_if(low & (F.col("ctr") < cut)).alias("low_ctr"),
        F.count_if(low & (F.col("ctr") > cut)).alias("high_ctr"),
    )


def global_ctr(units: DataFrame) -> DataFrame:
    """Group CTR as total likes over total views (a ratio of sums)."""
    sums = units.groupBy("exp_group").agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"))
    return sums.select("exp_group", "likes", "views", ratio("likes", "views").alias("ctr"))


def welch_columns(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column) -> tuple[Column, Column]:
    """Welch t and Welch-Satterthwaite df; null when a side has under 2 values or both variances are 0."""
    sa = var_a / n_a
    sb = var_b / n_b
    valid = (n_a >= 2) & (n_b >= 2) & ~((var_a == 0) & (var_b == 0))
    t = F.when(valid, (mean_a - mean_b) / F.sqrt(sa + sb))
    df = F.when(valid, (sa + sb) * (sa + sb) / (sa * sa / (n_a - 1) + sb * sb / (n_b - 1)))
    return t, df


def _pair_moments(long: DataFrame, keys: list[str], a: int, b: int) -> DataFrame:
    moments = long.where(F.col("exp_group").isin(a, b)).groupBy(*keys, "exp_group").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var")
    )
    side = {"a": a, "b": b}
    return moments.groupBy(*keys).agg(
        *[
            F.coalesce(F.max(F.when(F.col("exp_group") == g, F.col("n"))), F.lit(0).cast("long")).alias(f"n_{s}")
            for s, g in side.items()
        ],
        *[F.max(F.when(F.col("exp_group") == g, F.col(c))).alias(f"{c}_{s}") for s, g in side.items() for c in ["mean", "var"]],
    )


def welch_ttest(units: DataFrame, a: int, b: int, metrics: list[str], alternatives: list[str] | None = None) -> DataFrame:
    """Welch t-tests of each metric, group ``a`` first, in each alternative."""
    alternatives = alternatives or ALTERNATIVES
    wide = _pair_moments(long_metrics(units, metrics), ["metric"], a, b)
    t, df = welch_columns(F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"), F.col("mean_b"), F.col("var_b"))
    tested = wide.select("metric", "n_a", "n_b", "mean_a", "mean_b", t.alias("t"), df.alias("df"))
    with_alt = tested.select("*", F.explode(F.array(*[F.lit(x) for x in alternatives])).alias("alternative"))
    return with_alt.select(
        "metric", "alternative", "n_a", "n_b", "mean_a", "mean_b", "t", "df",
        t_pvalue(F.col("t"), F.col("df"), F.col("alternative")).alias("p_value"),
    )


def mann_whitney_u(units: DataFrame, a: int, b: int, metrics: list[str], alternatives: list[str] | None = None, keys: list[str] | None = None) -> DataFrame:
    """Mann-Whitney U of each metric (normal approximation, tie and continuity corrections), apart for each value of ``keys``.

    u counts pairs where the ``a`` value is greater, plus half the ties, from per-value counts and
    a distributed prefix sum of ``b`` counts over values.
    """
    alternatives = alternatives or ALTERNATIVES
    by = [*(keys or []), "metric"]
    long = long_metrics(units, metrics, keys).where(F.col("exp_group").isin(a, b))
    counts = value_counts(
        long, by, "value",
        {"ca": F.count_if(F.col("exp_group") == a), "cb": F.count_if(F.col("exp_group") == b)},
    )
    ranked = prefix_sums(counts, by, "value", ["cb"])
    ca = F.col("ca").cast("double")
    cb = F.col("cb").cast("double")
    tie = ca + cb
    stats = ranked.groupBy(*by).agg(
        F.sum("ca").cast("long").alias("n_a"),
        F.sum("cb").cast("long").alias("n_b"),
        F.sum(ca * (F.col("cb_below").cast("double") + cb / 2.0)).alias("u"),
        F.sum(tie * tie * tie - tie).alias("ties"),
    )
    na = F.col("n_a").cast("double")
    nb = F.col("n_b").cast("double")
    big_n = na + nb
    var = na * nb / 12.0 * (big_n + 1 - F.try_divide(F.col("ties"), big_n * (big_n - 1)))
    with_alt = stats.select("*", F.explode(F.array(*[F.lit(x) for x in alternatives])).alias("alternative"))
    alt = F.col("alternative")
    u_stat = (
        F.when(alt == "greater", F.col("u"))
        .when(alt == "less", na * nb - F.col("u"))
        .otherwise(F.greatest(F.col("u"), na * nb - F.col("u")))
    )
    z = F.when(var > 0, (u_stat - na * nb / 2.0 - 0.5) / F.sqrt(var))
    tail = normal_sf(z)
    p = F.when(z.isNotNull(), F.when(alt == "two-sided", F.least(F.lit(1.0), 2.0 * tail)).otherwise(tail))
    return with_alt.select(*by, "alternative", "n_a", "n_b", "u", z.alias("z"), p.alias("p_value"))


def candidate_count(n: int, candidate_factor: float = 1.0) -> float:
    """Expected candidates per group under the hash threshold of a top-n draw: n + 10 sqrt(n) + 64.

    The count of units below the threshold is binomial around this mean, so falling short of n
    is about ten standard deviations away; a group that does fall short is drawn again in full.
    """
    return (n + 10 * math.sqrt(n) + 64) * candidate_factor


def group_subsample(units: DataFrame, n: int, seed: int, replicate: int = 0) -> DataFrame:
    """Exactly n units per group: those with the smallest seeded MD5 prefix, ties by user_id.

    The per-group top-n is planned as a partial WindowGroupLimit before the shuffle, so each task
    sends at most n rows per group and the task that ranks a group sees at most n x tasks rows,
    from a single pass over the units.
    """
    h = md5_prefix_hex(seed, replicate, "user_id")
    w = Window.partitionBy("exp_group").orderBy(h, F.col("user_id"))
    return units.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


# Generated (unit, replicate) rows per task when a resampling job spreads its units.
REPLICATE_ROWS_PER_TASK = 4_000_000


def spread_for_replicates(units: DataFrame, replicates: int, rows_per_task: int = REPLICATE_ROWS_PER_TASK) -> DataFrame:
    """Checkpoints a unit table and hash-partitions it on user_id for a replicate explode.

    A unit table is small next to the units x replicates rows generated from it, and after
    aggregation adaptive execution may pack it into a single partition. The task count is
    sized from the generated rows instead, so every replicate job runs at full parallelism.
    The partitioning is a pure function of user_id, so retries see the same assignment.
    """
    spark = units.sparkSession
    ensure_checkpoint_dir(spark)
    saved = units.checkpoint(eager=True)
    total = saved.count()
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(total * replicates / rows_per_task))
    return saved.repartition(parts, "user_id")


def _replicate_moments(draws: DataFrame, n: int, metric: str) -> DataFrame:
    w = Window.partitionBy("replicate", "exp_group").orderBy("h", "user_id")
    top = draws.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.groupBy("replicate", "exp_group").agg(
        F.count(metric).alias("n"), F.avg(metric).alias("mean"), F.var_samp(metric).alias("var")
    )


def aa_pvalues(
    units: DataFrame, a: int, b: int, n: int, replicates: int, seed: int, metric: str = "ctr", candidate_factor: float = 1.0
) -> DataFrame:
    """A/A resampling: per replicate, n users per group by seeded MD5 order, then a Welch test.

    Every user's hash is computed for every replicate, but only users under a per-group hash
    threshold (expected n + 10 sqrt(n) + 64 of them) are shuffled to the top-n step, so the
    shuffle holds about replicates x 2 x (n + 10 sqrt(n) + 64) rows whatever the group sizes.
    A replicate whose candidates fall short of n is recomputed without the threshold, so the
    result is exact. ``candidate_factor`` scales the expected candidate count (below 1 only to
    exercise that path).
    """
    spark = units.sparkSession
    pool = spread_for_replicates(
        units.where(F.col(metric).isNotNull() & F.col("exp_group").isin(a, b)).select("exp_group", "user_id", metric),
        replicates,
    )
    # One row per tested group, so the sizes are read on the driver and enter the plan as literals.
    sizes = {r["exp_group"]: r["count"] for r in pool.groupBy("exp_group").count().collect()}
    expected = candidate_count(n, candidate_factor)
    thresholds = {
        g: TWO_POW_32 if size <= n else min(TWO_POW_32, math.ceil(expected * TWO_POW_32 / size)) for g, size in sizes.items()
    }
    # Hash prefixes are compared as fixed-width hex strings; a group taken whole has no bound.
    below = F.lit(True)
    for g, value in thresholds.items():
        bound = F.lit(True) if value >= TWO_POW_32 else F.col("h") < F.lit(hex_threshold(value))
        below = F.when(F.col("exp_group") == g, bound).otherwise(below)
    draws = pool.select(
        "exp_group", "user_id", metric,
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(replicates - 1).cast("long"))).alias("replicate"),
    ).withColumn("h", md5_prefix_hex(seed, F.col("replicate"), "user_id"))
    moments = _replicate_moments(draws.where(below), n, metric).checkpoint(eager=True)
    size_of = F.create_map(*[F.lit(x) for kv in sizes.items() for x in kv]) if sizes else F.create_map()
    # At most two rows per replicate, so the list of replicates to redo has a proven bound.
    short = moments.where(F.col("n") < F.least(size_of[F.col("exp_group")], F.lit(n))).select("replicate", "exp_group")
    redo_draws = pool.join(F.broadcast(short), "exp_group").withColumn("h", md5_prefix_hex(seed, F.col("replicate"), "user_id"))
    redone = _replicate_moments(redo_draws, n, metric)
    final = moments.join(short, ["replicate", "exp_group"], "left_anti").unionByName(redone)
    side = {"a": a, "b": b}
    wide = final.groupBy("replicate").agg(
        *[F.coalesce(F.max(F.when(F.col("exp_group") == g, F.col("n"))), F.lit(0).cast("long")).alias(f"n_{s}") for s, g in side.items()],
        *[F.max(F.when(F.col("exp_group") == g, F.col(c))).alias(f"{c}_{s}") for s, g in side.items() for c in ["mean", "var"]],
    )
    all_replicates = spark.range(replicates).withColumnRenamed("id", "replicate")
    wide = all_replicates.join(wide, "replicate", "left").select(
        "replicate",
        F.coalesce("n_a", F.lit(0).cast("long")).alias("n_a"),
        F.coalesce("n_b", F.lit(0).cast("long")).alias("n_b"),
        "mean_a", "var_a", "mean_b", "var_b",
    )
    t, df = welch_columns(F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"), F.col("mean_b"), F.col("var_b"))
    tested = wide.select("replicate", "n_a", "n_b", t.alias("t"), df.alias("df"))
    return tested.select("replicate", "n_a", "n_b", "t", t_pvalue(F.col("t"), F.col("df"), "two-sided").alias("p_value"))


def poisson_bootstrap(units: DataFrame, groups: list[int], replicates: int, seed: int) -> DataFrame:
    """Global CTR of each group under independent Poisson(1) user weights, per replicate.

    Users x replicates rows stream through a generator into a partial aggregate, so only the
    per-(replicate, group) sums are shuffled.
    """
    rows = spread_for_replicates(units.where(F.col("exp_group").isin(groups)), replicates).select(
        "exp_group", "user_id", "likes", "views",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(replicates - 1).cast("long"))).alias("replicate"),
    )
    weight = poisson_weight(md5_uniform(seed, F.col("replicate"), "user_id"))
    weighted = rows.select("replicate", "exp_group", weight.alias("w"), "likes", "views")
    sums = weighted.groupBy("replicate", "exp_group").agg(
        F.sum(F.col("w") * F.col("likes")).alias("likes"), F.sum(F.col("w") * F.col("views")).alias("views")
    )
    return sums.select("replicate", "exp_group", ratio("likes", "views").alias("ctr"))


def bootstrap_diff(boot: DataFrame, a: int, b: int) -> DataFrame:
    """Pairs the replicates of groups a and b: ctr_a, ctr_b and their difference."""
    paired = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == a, F.col("ctr"))).alias("ctr_a"),
        F.max(F.when(F.col("exp_group") == b, F.col("ctr"))).alias("ctr_b"),
    )
    return paired.select("replicate", "ctr_a", "ctr_b", (F.col("ctr_a") - F.col("ctr_b")).alias("diff"))


def linearized_likes(units: DataFrame, control_of: dict[int, int], keep: list[str] | None = None) -> DataFrame:
    """likes - control_ctr * views, where control_ctr is the global CTR of the unit's control group.

    Columns of ``units`` named in ``keep`` stay too.
    """
    mapping = F.create_map(*[F.lit(x) for kv in control_of.items() for x in kv])
    controls = global_ctr(units.where(F.col("exp_group").isin(sorted(set(control_of.values())))))
    controls = controls.select(F.col("exp_group").alias("control_group"), F.col("ctr").alias("control_ctr"))
    mapped = units.where(F.col("exp_group").isin(list(control_of))).withColumn("control_group", mapping[F.col("exp_group")])
    joined = mapped.join(F.broadcast(controls), "control_group", "left")
    return joined.select(
        "exp_group", "user_id", "likes", "views", "ctr", "control_ctr",
        (F.col("likes") - F.col("control_ctr") * F.col("views")).alias("linearized_likes"), *(keep or []),
    )


def linearized_ttest(units: DataFrame, pairs: list[tuple[int, int]], alternatives: list[str] | None = None) -> DataFrame:
    """Welch tests of per-user CTR and linearized likes for each (control, treatment) pair."""
    out = None
    for control, treatment in pairs:
        lin = linearized_likes(units, {control: control, treatment: control})
        tested = welch_ttest(lin, control, treatment, ["ctr", "linearized_likes"], alternatives).select(
            F.lit(control).alias("control_group"), F.lit(treatment).alias("treatment_group"),
            "metric", "alternative", "n_a", "n_b", "t", "df", "p_value",
        )
        out = tested if out is None else out.unionByName(tested)
    return out


def prior_adjusted_ttest(units: DataFrame, prior: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """Welch tests of linearized likes, freed of what the users' earlier behaviour explains.

    Part of the spread between users was there before the experiment. Its share is estimated by regression on the
    same users' linearized likes of ``prior``, units of an earlier period, and taken off. The treatment can't have
    changed that period, so the difference between groups stays unbiased while its error shrinks by ``variance_ratio``.
    Users without earlier rows had 0 likes and views then.
    """
    before = prior.select("exp_group", "user_id", F.col("likes").alias("prior_likes"), F.col("views").alias("prior_views"))
    zero = F.lit(0)
    both = units.join(before, ["exp_group", "user_id"], "left")
    y = linearized_likes(both, {g: control for control, treatment in pairs for g in (control, treatment)}, ["prior_likes", "prior_views"])
    control_of = F.create_map(*[F.lit(x) for control, treatment in pairs for g in (control, treatment) for x in (g, control)])
    rows = y.where(F.col("linearized_likes").isNotNull()).select(
        control_of[F.col("exp_group")].alias("control_group"), "exp_group", F.col("linearized_likes").alias("y"),
        (F.coalesce("prior_likes", zero) - F.col("control_ctr") * F.coalesce("prior_views", zero)).alias("x"),
    )
    ensure_checkpoint_dir(units.sparkSession)
    rows = rows.checkpoint()
    slope = F.when(F.max("x") > F.min("x"), F.covar_pop("x", "y") / F.var_pop("x")).otherwise(0.0)
    fit = rows.groupBy("control_group").agg(slope.alias("theta"), F.avg("x").alias("mean_x"))  # one row per pair
    z = rows.join(F.broadcast(fit), "control_group").withColumn("z", F.col("y") - F.col("theta") * (F.col("x") - F.col("mean_x")))
    moments = z.groupBy("control_group", "exp_group", "theta").agg(
        F.count("*").alias("n"), F.avg("z").alias("mean"), F.var_samp("z").alias("var"), F.var_samp("y").alias("var_y")
    )
    is_control = F.col("exp_group") == F.col("control_group")
    side = {"a": is_control, "b": ~is_control}
    wide = moments.groupBy("control_group", "theta").agg(
        *(F.max(F.when(of, F.col(c))).alias(f"{c}_{s}") for s, of in side.items() for c in ("n", "mean", "var", "var_y"))
    ).withColumns({n: F.coalesce(n, F.lit(0).cast("long")) for n in ("n_a", "n_b")})
    t, df = welch_columns(*(F.col(c) for c in ("n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b")))
    treatment_of = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    error = {v: F.try_divide(f"{v}_a", "n_a") + F.try_divide(f"{v}_b", "n_b") for v in ("var", "var_y")}
    tested = wide.select("*", t.alias("t"), df.alias("df"))
    return tested.select(
        "control_group", treatment_of[F.col("control_group")].alias("treatment_group"), "n_a", "n_b", "theta",
        (F.col("mean_a") - F.col("mean_b")).alias("diff"), "t", "df",
        t_pvalue(F.col("t"), F.col("df"), "two-sided").alias("p_value"), ratio(error["var"], error["var_y"]).alias("variance_ratio"),
    )


def always_valid_test(
    feed: DataFrame, pairs: list[tuple[int, int]], first_day: dt.date, last_day: dt.date, alpha: float = 0.05, spread: float = 0.05
) -> DataFrame:
    """Tests of per-user CTR that may be read after every day, and stopped at any of them.

    A usual p-value read daily raises false alarms well above ``alpha``. This one is a sequential likelihood ratio,
    averaged over effects of about ``spread``; it stays valid however often one looks, and never rises again.
    """
    day = event_date("time")
    groups = sorted({g for pair in pairs for g in pair})
    rows = feed.where(F.col("exp_group").isin(groups) & day.between(lit_date(first_day), lit_date(last_day)))
    daily = rows.groupBy("exp_group", "user_id", day.alias("day")).agg(count_action("like").alias("likes"), count_action("view").alias("views"))
    looks = daily.withColumn("look_date", F.explode(F.sequence("day", lit_date(last_day))))
    units = looks.groupBy("exp_group", "look_date", "user_id").agg(ratio(F.sum("likes"), F.sum("views")).alias("ctr"))
    moments = units.groupBy("exp_group", "look_date").agg(F.count("ctr").alias("n"), F.avg("ctr").alias("mean"), F.var_samp("ctr").alias("var"))

    # One row per pair and day, and at most one per group and day to fill it with.
    grid = feed.sparkSession.createDataFrame(pairs, "control_group int, treatment_group int")
    grid = grid.withColumn("look_date", F.explode(F.sequence(lit_date(first_day), lit_date(last_day))))
    for side, group in (("a", "control_group"), ("b", "treatment_group")):
        columns = [F.col(c).alias(f"{c}_{side}") for c in ("n", "mean", "var")]
        grid = grid.join(F.broadcast(moments.select(F.col("exp_group").alias(group), "look_date", *columns)), [group, "look_date"], "left")
    n_a, n_b = (F.coalesce(n, F.lit(0).cast("long")) for n in ("n_a", "n_b"))
    variance = F.col("var_a") / n_a + F.col("var_b") / n_b
    tested = grid.select(
        "control_group", "treatment_group", "look_date", n_a.alias("n_a"), n_b.alias("n_b"), (F.col("mean_a") - F.col("mean_b")).alias("diff"),
        F.when((n_a >= 2) & (n_b >= 2) & (variance > 0), variance).alias("v"),
    )
    v, t, diff = F.col("v"), spread**2, F.col("diff")
    p_value = F.sqrt((v + t) / v) * F.exp(-t * diff * diff / (2 * v * (v + t)))
    reach = F.sqrt(2 * v * (v + t) / t * F.log(F.sqrt((v + t) / v) / alpha))
    so_far = Window.partitionBy("control_group", "treatment_group").orderBy("look_date")
    return tested.select(
        "control_group", "treatment_group", "look_date", "n_a", "n_b", "diff",
        F.least(F.min(p_value).over(so_far), F.lit(1.0)).alias("p_value"), (diff - reach).alias("ci_low"), (diff + reach).alias("ci_high"),
    )
