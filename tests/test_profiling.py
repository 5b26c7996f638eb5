import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewise.operators import profiling as PR
from pricewise.operators.stats import boxplot_stats, pooled_t_tests, student_t_p_value
from pricewise.plans import profiling as Q
from tests.oracle import assert_matches_sql, duckdb_views

ORACLE_CASES = [
    (Q.column_profile, Q.COLUMN_PROFILE_SQL),
    (Q.null_counts, Q.NULL_COUNTS_SQL),
    (Q.distinct_counts, Q.DISTINCT_COUNTS_SQL),
    (Q.cardinality_classes, Q.CARDINALITY_CLASSES_SQL),
    (Q.cardinality_compare, Q.CARDINALITY_COMPARE_SQL),
    (Q.numeric_summary, Q.NUMERIC_SUMMARY_SQL),
    (Q.iqr_outliers, Q.IQR_OUTLIERS_SQL),
    (Q.step_histogram, Q.STEP_HISTOGRAM_SQL),
    (Q.raw_log_histograms, Q.RAW_LOG_HISTOGRAMS_SQL),
    (Q.log_histogram, Q.LOG_HISTOGRAM_SQL),
    (Q.category_value_counts, Q.CATEGORY_VALUE_COUNTS_SQL),
    (Q.correlation_matrix, Q.CORRELATION_MATRIX_SQL),
    (Q.log_correlation_matrix, Q.LOG_CORRELATION_MATRIX_SQL),
    (Q.price_boxplot_stats, Q.PRICE_BOXPLOT_STATS_SQL),
    (Q.category_pairs, Q.CATEGORY_PAIRS_SQL),
    (Q.unseen_test_categories, Q.UNSEEN_TEST_CATEGORIES_SQL),
    (Q.schema_diff, Q.SCHEMA_DIFF_SQL),
]
IDS = [q.__name__ for q, _ in ORACLE_CASES]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_cardinality_class_boundaries(spark):
    df = spark.createDataFrame([(n,) for n in [1, 2, 3, 20, 21, 50, 51]], "d long")
    got = [r[0] for r in df.select(PR.cardinality_class(F.col("d"))).collect()]
    assert got == ["binary", "binary", "categorical", "categorical", "large_categorical",
                   "large_categorical", "other"]


def test_iqr_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = PR.iqr_outliers(df, ["x"]).first()
    assert (r.q1, r.q3, r.low_fence, r.high_fence) == (1.75, 4.75, -2.75, 9.25)
    assert (r.low_outliers, r.high_outliers) == (False, True)
    # A value exactly on a fence is not an outlier.
    edge = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (1.0,), (2.0,), (2.0,), (2.0,), (3.0,)], "x double")
    e = PR.iqr_outliers(edge, ["x"]).first()
    assert e.low_fence == -0.5 or not e.low_outliers


def test_histogram_counts_sum_to_non_null(spark, sf001):
    h = Q.step_histogram(spark, sf001)
    total = h.agg(F.sum("count")).first()[0]
    assert total == spark.read.parquet(sf001 + "/train_listings.parquet").where("mileage is not null").count()
    raw = Q.raw_log_histograms(spark, sf001)
    assert raw.agg(F.max("bin")).first()[0] <= 24


def test_correlation_laws(spark, sf001):
    rows = Q.correlation_matrix(spark, sf001).collect()
    m = {(r.col_a, r.col_b): r.corr for r in rows}
    for (a, b), v in m.items():
        assert v is None or -1.0 <= v <= 1.0
        assert (v is None and m[(b, a)] is None) or abs(v - m[(b, a)]) < 1e-12
        if a == b and v is not None:
            assert abs(v - 1.0) < 1e-9


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = {(r.col_a, r.col_b): r.corr for r in PR.correlation_matrix(df, ["a", "b"]).collect()}
    assert m[("a", "b")] is None and m[("b", "b")] is None and m[("a", "a")] == 1.0


def test_boxplot_hand_case(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]], "g string, price double")
    r = boxplot_stats(df, "g").first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers, r.rows) == (1.0, 4.0, 1, 5)


def _t_sf_two_sided(t, dof):
    # Brute-force: integrate the Student t density numerically (Simpson's rule).
    c = math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2))
    f = lambda x: c * (1 + x * x / dof) ** (-(dof + 1) / 2)
    n = 20000
    a, b = 0.0, abs(t)
    h = (b - a) / n
    s = f(a) + f(b) + sum((4 if i % 2 else 2) * f(a + i * h) for i in range(1, n))
    return 1.0 - 2.0 * (s * h / 3)


def test_t_p_value_against_integration(spark):
    df = spark.createDataFrame([(2.228138852, 10), (0.5, 3), (4.0, 40)], "t double, dof long")
    got = [r[0] for r in df.select(student_t_p_value(F.col("t"), F.col("dof"))).collect()]
    assert abs(got[0] - 0.05) < 1e-6
    for (t, dof), p in zip([(2.228138852, 10), (0.5, 3), (4.0, 40)], got):
        assert abs(p - _t_sf_two_sided(t, dof)) < 1e-6


TTEST_T_SQL = """
WITH l AS (SELECT column_name, value, price FROM train_listings
           UNPIVOT (value FOR column_name IN ({cols})) WHERE price IS NOT NULL),
m AS (SELECT column_name, value, count(*) AS n, avg(price) AS mean,
             coalesce(var_samp(price), 0) AS var FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM m),
p AS (SELECT a.column_name, a.value AS value_a, b.value AS value_b, a.n + b.n - 2 AS dof,
        ((a.n - 1) * a.var + (b.n - 1) * b.var) / (a.n + b.n - 2) AS pooled, a.n AS na, b.n AS nb,
        a.mean AS ma, b.mean AS mb
      FROM r a JOIN r b ON a.column_name = b.column_name AND a.rk = 1 AND b.rk = 2)
SELECT column_name, value_a, value_b,
  CASE WHEN dof >= 1 AND pooled > 0 THEN (ma - mb) / sqrt(pooled * (1.0 / na + 1.0 / nb)) END AS t,
  dof
FROM p
"""


def test_ttest_t_and_dof_match_sql(spark, sf001):
    from pricewise.sources.tables import CATEGORY_COLUMNS
    df = Q.category_price_ttest(spark, sf001)
    assert df.select("alpha").distinct().count() == 3
    one = df.where(F.col("alpha") == 0.05).select("column_name", "value_a", "value_b", "t", "dof")
    assert_matches_sql(one, sf001, TTEST_T_SQL.format(cols=", ".join(CATEGORY_COLUMNS)))


def test_ttest_all_pairs_and_verdicts(spark):
    rows = [("a", 10.0), ("a", 12.0), ("a", 11.0), ("b", 30.0), ("b", 31.0), ("c", 11.0)]
    df = spark.createDataFrame(rows, "g string, price double")
    out = pooled_t_tests(df, ["g"], pairs="all").where("alpha = 0.05").collect()
    assert {(r.value_a, r.value_b) for r in out} == {("a", "b"), ("a", "c"), ("b", "c")}
    ab = [r for r in out if (r.value_a, r.value_b) == ("a", "b")][0]
    assert ab.dof == 3 and ab.t < 0 and ab.significant
    top = pooled_t_tests(df, ["g"]).collect()
    assert {(r.value_a, r.value_b) for r in top} == {("a", "b")} and len(top) == 3
    const = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0)], "g string, price double")
    r = pooled_t_tests(const, ["g"]).first()
    assert r.t is None and r.p is None and r.significant is False


def test_approx_distinct_within_bound(spark, sf001):
    exact = {(r.side, r.column_name): r.distinct for r in Q.distinct_counts(spark, sf001).collect()}
    for r in Q.approx_distinct_counts(spark, sf001).collect():
        e = exact[(r.side, r.column_name)]
        assert (e == 0 and r.approx_distinct == 0) or abs(r.approx_distinct - e) <= 0.05 * e


def test_approx_quantiles_rank_bound(spark, sf001):
    con = duckdb_views(sf001)
    prices = {}
    for b, p in con.execute("select brand, price from train_listings where price is not null "
                            "and brand is not null").fetchall():
        prices.setdefault(b, []).append(p)
    for r in Q.approx_price_quantiles(spark, sf001).collect():
        xs = sorted(prices[r.brand])
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_profiles_follow_the_stored_columns(spark, sf0001, scratch):
    train, test = (pd.read_parquet(f"{sf0001}/{side}_listings.parquet") for side in ("train", "test"))
    train.drop(columns="wheel").assign(vin="x", mileage=train["mileage"].astype(str)).to_parquet(scratch + "/train_listings.parquet")
    test.to_parquet(scratch + "/test_listings.parquet")
    diff = {r.column_name: tuple(r)[1:] for r in Q.schema_diff(spark, scratch).collect()}
    assert (diff["wheel"], diff["vin"], diff["mileage"]) == ((False, True, False), (True, False, False), (True, True, False))
    profile = {r.column_name: r.data_type for r in Q.column_profile(spark, scratch).where("side = 'train'").collect()}
    assert "wheel" not in profile and (profile["vin"], profile["mileage"]) == ("string", "string")
    assert "vin" in {r.column_name for r in Q.distinct_counts(spark, scratch).collect()}
