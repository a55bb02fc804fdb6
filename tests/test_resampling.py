"""Seeded resampling is exact against brute force and does not depend on partitioning."""

import hashlib
import statistics

from pyspark.sql import functions as F

from feedlens.functions.stats import poisson_cdf
from feedlens.operators import experiments as ops
from feedlens.operators.ranking import prefix_sums, value_counts
from feedlens.plans import experiments

UNIT = "exp_group int, user_id long, likes long, views long, ctr double"


def _units(spark, n=120):
    rows = []
    for g in (2, 3):
        for i in range(n):
            uid = g * 10_000 + i
            views = (i * 7 + g) % 23
            likes = (i * 3) % (views + 1)
            rows.append((g, uid, likes, views, likes / views if views else None))
    return spark.createDataFrame(rows, UNIT)


def _h(seed, r, uid):
    return int(hashlib.md5(f"{seed}-{r}-{uid}".encode()).hexdigest()[:8], 16)


def _welch_t(a, b):
    va, vb = statistics.variance(a) / len(a), statistics.variance(b) / len(b)
    return (statistics.mean(a) - statistics.mean(b)) / (va + vb) ** 0.5


def test_aa_pvalues_match_brute_force_including_short_candidates(spark):
    units = _units(spark)
    pool = [r for r in units.collect() if r.ctr is not None]
    for factor in (1.0, 0.3):
        got = {r.replicate: r for r in ops.aa_pvalues(units, 2, 3, 20, 15, 7, candidate_factor=factor).collect()}
        for r in range(15):
            side = {}
            for g in (2, 3):
                chosen = sorted((u for u in pool if u.exp_group == g), key=lambda u: (_h(7, r, u.user_id), u.user_id))[:20]
                side[g] = [u.ctr for u in chosen]
            assert got[r].n_a == 20 and got[r].n_b == 20
            assert abs(got[r].t - _welch_t(side[2], side[3])) < 1e-9


def test_subsample_is_partition_independent(spark):
    units = _units(spark)
    a = ops.group_subsample(units.repartition(1), 25, 42).select("user_id").collect()
    b = ops.group_subsample(units.repartition(13), 25, 42).select("user_id").collect()
    assert sorted(a) == sorted(b) and len(a) == 50


def test_subsample_matches_brute_force(spark):
    units = _units(spark, n=400)
    rows = units.collect()
    got = ops.group_subsample(units, 25, 42, 3).collect()
    assert len(got) == 50
    for g in (2, 3):
        want = sorted((u for u in rows if u.exp_group == g), key=lambda u: (_h(42, 3, u.user_id), u.user_id))[:25]
        assert sorted(r.user_id for r in got if r.exp_group == g) == sorted(u.user_id for u in want)


def test_poisson_bootstrap_matches_brute_force(spark):
    units = _units(spark).where("exp_group = 2")
    cdf = poisson_cdf()
    rows = units.collect()
    got = {r.replicate: r.ctr for r in ops.poisson_bootstrap(units.repartition(5), [2], 30, 42).collect()}
    for r in range(30):
        likes = views = 0
        for u in rows:
            x = _h(42, r, u.user_id) / 2**32
            w = sum(1 for c in cdf if c <= x)
            likes, views = likes + w * u.likes, views + w * u.views
        assert abs(got[r] - likes / views) < 1e-12


def test_prefix_sums_with_a_hot_value(spark):
    values = [0.0] * 500 + [float(i % 37) for i in range(300)] + [None] * 5
    df = spark.createDataFrame([(1 if i % 3 else 2, v) for i, v in enumerate(values)], "k int, v double")
    ranked = prefix_sums(value_counts(df, ["k"], "v"), ["k"], "v", ["cnt"], partitions=7).collect()
    for r in ranked:
        below = sum(1 for i, v in enumerate(values) if v is not None and (1 if i % 3 else 2) == r.k and v < r.v)
        assert r.cnt_below == below


def test_linearized_likes_sum_to_zero_for_controls(spark, data_root):
    lin = experiments.linearized_likes(spark, f"{data_root}/sf0.01")
    sums = lin.where(F.col("exp_group").isin(0, 1)).groupBy("exp_group").agg(F.sum("linearized_likes").alias("s")).collect()
    assert all(abs(r.s) < 1e-6 for r in sums)
