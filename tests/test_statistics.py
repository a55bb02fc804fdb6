"""Known answers of the distribution functions and test statistics."""

import hashlib
import math
import statistics

from pyspark.sql import functions as F

from feedlens.functions.columns import age_group
from feedlens.functions.hashing import md5_mod, md5_prefix32
from feedlens.functions.stats import normal_ppf, normal_sf, poisson_cdf, student_t_two_sided
from feedlens.operators import experiments as ops

UNIT = "exp_group int, user_id long, likes long, views long, ctr double"


def _units(spark, groups):
    rows = []
    for g, values in groups.items():
        rows += [(g, g * 1000 + i, 0, 0, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, UNIT)


def test_welch_known_case(spark):
    out = {r.alternative: r for r in ops.welch_ttest(_units(spark, {1: [1, 2, 3, 4, 5], 2: [2, 4, 6, 8, 10]}), 1, 2, ["ctr"]).collect()}
    assert math.isclose(out["two-sided"].t, -1.897367, abs_tol=1e-6)
    assert math.isclose(out["two-sided"].df, 5.882353, abs_tol=1e-6)
    assert math.isclose(out["two-sided"].p_value, 0.107531, abs_tol=1e-6)
    assert math.isclose(out["less"].p_value + out["greater"].p_value, 1.0, abs_tol=1e-12)
    assert math.isclose(out["less"].p_value, out["two-sided"].p_value / 2, abs_tol=1e-12)


def test_welch_null_when_degenerate(spark):
    out = ops.welch_ttest(_units(spark, {1: [1, 1, 1], 2: [2, 2]}), 1, 2, ["ctr"]).collect()
    assert all(r.t is None and r.p_value is None for r in out)
    out = ops.welch_ttest(_units(spark, {1: [1], 2: [2, 3]}), 1, 2, ["ctr"]).collect()
    assert all(r.t is None for r in out)


def test_mann_whitney_known_case_and_identity(spark):
    units = _units(spark, {1: [1, 2, 3, 4, 5], 2: [2, 4, 6, 8, 10]})
    out = {r.alternative: r for r in ops.mann_whitney_u(units, 1, 2, ["ctr"]).collect()}
    assert out["two-sided"].u == 5.0
    assert math.isclose(out["two-sided"].p_value, 0.141238, abs_tol=1e-6)
    swapped = {r.alternative: r for r in ops.mann_whitney_u(units, 2, 1, ["ctr"]).collect()}
    assert swapped["two-sided"].u + out["two-sided"].u == 25.0
    assert math.isclose(swapped["less"].p_value, out["greater"].p_value, abs_tol=1e-12)


def test_mann_whitney_matches_brute_force_with_ties(spark):
    a = [0.0, 0.0, 0.1, 0.2, 0.2, 0.5, 1.0, 0.0]
    b = [0.0, 0.2, 0.2, 0.3, 0.0, 0.9]
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    out = ops.mann_whitney_u(_units(spark, {1: a, 2: b}), 1, 2, ["ctr"]).collect()
    assert all(r.u == u for r in out)


def test_shapiro_wilk_known_case(spark):
    values = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    (row,) = ops.shapiro_wilk(_units(spark, {1: values})).collect()
    assert math.isclose(row.w, 0.78881, abs_tol=5e-6)
    assert math.isclose(row.p_value, 0.00670, abs_tol=5e-6)
    assert row.calibrated


def test_shapiro_wilk_ties_and_small_groups(spark):
    rows = ops.shapiro_wilk(_units(spark, {1: [0.0] * 30 + [0.5] * 10 + [1.0] * 5, 2: [1.0, 2.0, 3.0]})).collect()
    by = {r.exp_group: r for r in rows}
    assert 0 < by[1].w < 1 and 0 <= by[1].p_value <= 1
    assert by[2].w is None and by[2].p_value is None


def test_skewness_known_case(spark):
    (row,) = ops.group_skewness(_units(spark, {1: [1, 2, 4, 9, 20]})).collect()
    assert math.isclose(row.skewness, 1.490120, abs_tol=1e-6)


def test_distribution_functions(spark):
    ps = [1e-300, 1e-10, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.9999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = df.select("p", normal_ppf(F.col("p")).alias("z")).collect()
    nd = statistics.NormalDist()
    assert max(abs(r.z - nd.inv_cdf(r.p)) for r in got) < 1e-12
    z = spark.createDataFrame([(1.96,)], "z double").select(normal_sf(F.col("z")).alias("p")).first().p
    assert math.isclose(z, 1 - nd.cdf(1.96), abs_tol=1e-12)
    t = spark.createDataFrame([(2.0, 10.0)], "t double, df double")
    p = t.select(student_t_two_sided(F.col("t"), F.col("df")).alias("p")).first().p
    assert math.isclose(p, 0.073388, abs_tol=1e-6)
    cdf = poisson_cdf()
    assert math.isclose(cdf[0], math.exp(-1)) and cdf[-1] < 1 and len(cdf) == 13


def test_md5_hashes_match_hashlib(spark):
    ids = spark.range(0, 1000).withColumnRenamed("id", "user_id")
    text = F.concat(F.col("user_id").cast("string"), F.lit("-salt"))
    rows = ids.select("user_id", md5_mod(text, 7).alias("g"), md5_prefix32(42, 3, "user_id").alias("h")).collect()
    for r in rows:
        assert r.g == int(hashlib.md5(f"{r.user_id}-salt".encode()).hexdigest(), 16) % 7
        assert r.h == int(hashlib.md5(f"42-3-{r.user_id}".encode()).hexdigest()[:8], 16)


def test_age_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(a,) for a in [14, 18, 19, 50, 66, None]], "age int")
    labels = [r.g for r in df.select(age_group("age", F.lit(14), F.lit(66)).alias("g")).collect()]
    assert labels == ["13-18", "13-18", "18-25", "35-50", "50-66", None]


def test_groups_of_one_value_without_values_and_of_ties(spark):
    """Invented units: group 1 has one value, group 2 none, groups 3 and 4 the same value throughout."""
    from feedlens.operators import experiments as ops

    rows = [(1, 1, 0.5), (2, 2, None), (2, 3, None), *((g, u, 0.25) for g in (3, 4) for u in range(10, 16))]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, ctr double")
    shapiro = {r.exp_group: r for r in ops.shapiro_wilk(units).collect()}
    assert shapiro[1].w is None and shapiro[1].p_value is None and shapiro[3].w == 1.0
    assert (shapiro[2].n, shapiro[2].w, shapiro[2].p_value) == (0, None, None)
    described = {r.exp_group: r for r in ops.describe_by_group(units, ["ctr"]).collect()}
    assert (described[2]["count"], described[2].mean, described[2].q50) == (0, None, None) and described[1]["count"] == 1
    assert {r.exp_group: (r.n, r.skewness) for r in ops.group_skewness(units).collect()}[2] == (0, None)
    box = {r.exp_group: r for r in ops.box_stats(units).collect()}
    assert (box[2].median, box[2].lower_whisker, box[2].outliers) == (None, None, 0) and box[3].median == 0.25
    assert all(r.z is None and r.p_value is None for r in ops.mann_whitney_u(units, 3, 4, ["ctr"]).collect())
