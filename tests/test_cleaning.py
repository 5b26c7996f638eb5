import pytest
from pricewise.functions.numbers import floor_to_step, round_to_step
from pricewise.functions.translit import transliterate, transliterate_py
from pricewise.operators.encoding import fit_category_codes, standardize
from pricewise.plans import cleaning as C
from tests.oracle import assert_matches_sql

ORACLE_CASES = [
    (C.ownership_months, C.OWNERSHIP_MONTHS_SQL),
    (C.short_trim_name, C.SHORT_TRIM_NAME_SQL),
    (C.engine_specs, C.ENGINE_SPECS_SQL),
    (C.numeric_transforms, C.NUMERIC_TRANSFORMS_SQL),
    (C.transliterated_values, C.TRANSLITERATED_VALUES_SQL),
    (C.combined_listings, C.COMBINED_LISTINGS_SQL),
    (C.standardized_numbers, C.STANDARDIZED_NUMBERS_SQL),
    (C.category_codes, C.CATEGORY_CODES_SQL),
    (C.one_hot_categories, C.ONE_HOT_CATEGORIES_SQL),
    (C.extreme_listings, C.EXTREME_LISTINGS_SQL),
    (C.top_brand_listings, C.TOP_BRAND_LISTINGS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_rounding_hand_cases(spark):
    df = spark.createDataFrame([(25000.0,), (35000.0,), (10999.0,)], "x double")
    out = df.select(round_to_step("x").alias("r"), floor_to_step("x").alias("f")).collect()
    assert [r.r for r in out] == [20000.0, 40000.0, 10000.0]
    assert [r.f for r in out] == [25000.0, 35000.0, 10000.0]


def test_transliteration_hand_cases(spark):
    names = ["Владельцы", "Руль", "РУЛЬ", "ПТС", "Чёрный ёж", "abc"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(transliterate("s")).collect()]
    assert got == ["vladelzy", "rul", "rul_", "pts", "chernyj ezh", "abc"]
    assert [transliterate_py(n) for n in names] == got


def test_standardize_and_codes(spark):
    df = spark.createDataFrame([(1.0, 7.0, "b"), (3.0, 7.0, "a"), (None, 7.0, None)],
                               "x double, c double, s string")
    z = standardize(df, ["x", "c"]).collect()
    assert [r.z_x for r in z] == [-1.0, 1.0, None]
    assert [r.z_c for r in z] == [0.0, 0.0, 0.0]
    codes = {(r.value, r.code) for r in fit_category_codes(df, ["s"]).collect()}
    assert codes == {("a", 0), ("b", 1), (None, -1)}


def test_listing_sample_is_seeded(spark, sf001):
    a = C.listing_sample(spark, sf001, n=7, seed=3).collect()
    b = C.listing_sample(spark, sf001, n=7, seed=3).collect()
    assert a == b and len({r.sell_id for r in a}) == 7
    assert C.listing_sample(spark, sf001, n=10 ** 7).count() == \
        spark.read.parquet(sf001 + "/train_listings.parquet").select("sell_id").distinct().count()
