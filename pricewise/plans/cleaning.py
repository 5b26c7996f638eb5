"""Cleaning and encoding jobs over the labelled and unlabelled listings.

Each job reads only the columns it needs (the Parquet scan is pruned), keeps
exact repeated rows once where the job asks for distinct rows, and returns
one row per (sell_id, sample) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions import numbers as N
from pricewise.functions import parsing as P
from pricewise.functions.translit import transliterate
from pricewise.operators.cleaning import extreme_rows, keep_top_k, tagged_union
from pricewise.operators.encoding import fit_category_codes, one_hot_slots, standardize
from pricewise.sources.tables import (CATEGORY_COLUMNS, both_sides, read_test, read_train,
                                      string_columns)

# Category columns that the tabular recipe one-hot encodes.
ONE_HOT_COLUMNS = ["bodyType", "brand", "color", "fuelType", "model_info",
                   "vehicleTransmission", "owners", "title_doc", "drive"]
# Numeric listing columns that the recipe z-scores directly.
SCALED_COLUMNS = ["mileage", "modelDate", "numberOfDoors", "productionDate"]


def ownership_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text ownership duration parsed into months."""
    df = both_sides(spark, tables_dir, ["ownership"])
    return df.select("sell_id", "sample", "ownership",
                     P.ownership_months("ownership").alias("months"))


OWNERSHIP_MONTHS_SQL = """
WITH d AS (
  SELECT sell_id, 1 AS sample, ownership FROM (SELECT DISTINCT * FROM train_listings)
  UNION ALL SELECT sell_id, 0, ownership FROM (SELECT DISTINCT * FROM test_listings)),
n AS (SELECT *, regexp_extract_all(ownership, '[0-9]+') AS nums FROM d)
SELECT sell_id, sample, ownership,
  CAST(CASE WHEN ownership IS NULL THEN 0
       WHEN length(ownership) - length(replace(ownership, 'и', '')) = 1
         THEN TRY_CAST(nums[1] AS INTEGER) * 12 + TRY_CAST(nums[2] AS INTEGER)
       WHEN contains(ownership, 'мес') THEN TRY_CAST(nums[1] AS INTEGER)
       ELSE TRY_CAST(nums[1] AS INTEGER) * 12 END AS INTEGER) AS months
FROM n
"""


def short_trim_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim name shortened to the part before the engine volume, keeping '4WD'."""
    df = both_sides(spark, tables_dir, ["name"])
    return df.select("sell_id", "sample", "name", P.short_trim_name("name").alias("short_name"))


SHORT_TRIM_NAME_SQL = r"""
WITH d AS (
  SELECT sell_id, 1 AS sample, name FROM (SELECT DISTINCT * FROM train_listings)
  UNION ALL SELECT sell_id, 0, name FROM (SELECT DISTINCT * FROM test_listings))
SELECT sell_id, sample, name,
  CASE WHEN regexp_matches(name, ' [0-9]\.[0-9]') THEN string_split_regex(name, ' [0-9]\.[0-9]')[1]
       WHEN regexp_matches(name, '[0-9]\.[0-9]') THEN 'no_val'
       ELSE string_split(name, ' AT')[1] END
  || CASE WHEN contains(name, '4WD') THEN ' 4WD' ELSE '' END AS short_name
FROM d
"""


def engine_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine power (int) and displacement (double) parsed from unit-suffixed text."""
    df = both_sides(spark, tables_dir, ["enginePower", "engineDisplacement"])
    return df.select("sell_id", "sample", P.engine_power("enginePower").alias("power"),
                     P.engine_displacement("engineDisplacement").alias("displacement"))


ENGINE_SPECS_SQL = """
WITH d AS (
  SELECT sell_id, 1 AS sample, enginePower, engineDisplacement FROM (SELECT DISTINCT * FROM train_listings)
  UNION ALL SELECT sell_id, 0, enginePower, engineDisplacement FROM (SELECT DISTINCT * FROM test_listings)),
e AS (SELECT *, CASE WHEN engineDisplacement = 'undefined LTR' THEN '0.0 LTR'
                     ELSE engineDisplacement END AS disp FROM d)
SELECT sell_id, sample,
  TRY_CAST(left(enginePower, length(enginePower) - 4) AS INTEGER) AS power,
  TRY_CAST(left(disp, length(disp) - 4) AS DOUBLE) AS displacement
FROM e
"""


def numeric_transforms(spark: SparkSession, tables_dir: str, ref_year: int = 2020) -> DataFrame:
    """Square-root and log transforms of the years and mileage used as model inputs."""
    df = both_sides(spark, tables_dir, ["modelDate", "mileage", "productionDate"])
    return df.select("sell_id", "sample",
                     N.sqrt_year("modelDate").alias("sqrt_model_date"),
                     N.log1p_value("mileage").alias("log_mileage"),
                     N.log_age("modelDate", ref_year).alias("log_model_age"),
                     N.log1p_value("productionDate").alias("log_production_date"))


NUMERIC_TRANSFORMS_SQL = """
WITH d AS (
  SELECT sell_id, 1 AS sample, modelDate, mileage, productionDate FROM (SELECT DISTINCT * FROM train_listings)
  UNION ALL SELECT sell_id, 0, modelDate, mileage, productionDate FROM (SELECT DISTINCT * FROM test_listings))
SELECT sell_id, sample,
  sqrt(modelDate::DOUBLE) AS sqrt_model_date,
  CASE WHEN mileage > -1 THEN ln(1 + mileage::DOUBLE) END AS log_mileage,
  CASE WHEN modelDate < 2020 THEN ln((2020 - modelDate)::DOUBLE) END AS log_model_age,
  CASE WHEN productionDate > -1 THEN ln(1 + productionDate::DOUBLE) END AS log_production_date
FROM d
"""


def transliterated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latin spelling of every category value and of every column name."""
    train = read_train(spark, tables_dir)
    cols = string_columns(train)
    values = (train.select(*cols).unpivot([], cols, "column_name", "value")
              .where(F.col("value").isNotNull()).distinct())
    names = spark.createDataFrame([(n,) for n in train.columns], "value string") \
        .select(F.lit("column_name").alias("column_name"), "value")
    return values.unionByName(names).withColumn("latin", transliterate("value"))


TRANSLITERATED_VALUES_SQL = f"""
WITH v AS (
  SELECT DISTINCT column_name, value FROM (
    UNPIVOT train_listings ON {', '.join(CATEGORY_COLUMNS)} INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'column_name', column_name FROM (DESCRIBE SELECT * FROM train_listings)),
l AS (SELECT column_name, value, lower(replace(replace(value, 'Ъ', '_'), 'Ь', '_')) AS s FROM v)
SELECT column_name, value,
  translate(replace(replace(replace(replace(replace(replace(replace(s,
    'ж', 'zh'), 'х', 'kh'), 'ч', 'ch'), 'ш', 'sh'), 'щ', 'sh'), 'ю', 'yu'), 'я', 'ya'),
    'абвгдеёзийклмнопрстуфцыэъь', 'abvgdeezijklmnoprstufzye') AS latin
FROM l
"""


def combined_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides stacked, each side's mileage maximum capped, test price set to 0."""
    train = read_train(spark, tables_dir).select("sell_id", "mileage", "price")
    test = read_test(spark, tables_dir).select("sell_id", "mileage")
    return tagged_union(train, test).select(
        "sell_id", F.col("sample").cast("int").alias("sample"), "mileage", "price")


COMBINED_LISTINGS_SQL = """
SELECT sell_id, 1 AS sample,
  CASE WHEN mileage = (SELECT max(mileage) FROM train_listings) THEN 99999 ELSE mileage END AS mileage,
  price
FROM train_listings
UNION ALL
SELECT sell_id, 0,
  CASE WHEN mileage = (SELECT max(mileage) FROM test_listings) THEN 100000 ELSE mileage END,
  0.0
FROM test_listings
"""


def standardized_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores (population deviation) of the numeric columns over both sides."""
    df = both_sides(spark, tables_dir, SCALED_COLUMNS)
    z = standardize(df, SCALED_COLUMNS)
    return z.select("sell_id", "sample", *[f"z_{c}" for c in SCALED_COLUMNS])


STANDARDIZED_NUMBERS_SQL = """
WITH d AS (
  SELECT sell_id, 1 AS sample, mileage, modelDate, numberOfDoors, productionDate
  FROM (SELECT DISTINCT * FROM train_listings)
  UNION ALL SELECT sell_id, 0, mileage, modelDate, numberOfDoors, productionDate
  FROM (SELECT DISTINCT * FROM test_listings)),
s AS (SELECT avg(mileage) am, stddev_pop(mileage) sm, avg(modelDate) ay, stddev_pop(modelDate) sy,
             avg(numberOfDoors) ad, stddev_pop(numberOfDoors) sd,
             avg(productionDate) ap, stddev_pop(productionDate) sp FROM d)
SELECT sell_id, sample,
  CASE WHEN mileage IS NULL THEN NULL WHEN sm = 0 THEN 0.0 ELSE (mileage - am) / sm END AS z_mileage,
  CASE WHEN modelDate IS NULL THEN NULL WHEN sy = 0 THEN 0.0 ELSE (modelDate - ay) / sy END AS z_modelDate,
  CASE WHEN numberOfDoors IS NULL THEN NULL WHEN sd = 0 THEN 0.0
       ELSE (numberOfDoors - ad) / sd END AS z_numberOfDoors,
  CASE WHEN productionDate IS NULL THEN NULL WHEN sp = 0 THEN 0.0
       ELSE (productionDate - ap) / sp END AS z_productionDate
FROM d CROSS JOIN s
"""


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based code per category value in code-point order; null codes as -1."""
    df = both_sides(spark, tables_dir, CATEGORY_COLUMNS)
    return fit_category_codes(df, CATEGORY_COLUMNS)


_STRING_COLUMNS_LIST = ", ".join(CATEGORY_COLUMNS)

CATEGORY_CODES_SQL = f"""
WITH d AS (
  SELECT DISTINCT {_STRING_COLUMNS_LIST} FROM (
    SELECT * EXCLUDE (price) FROM (SELECT DISTINCT * FROM train_listings)
    UNION ALL SELECT * FROM (SELECT DISTINCT * FROM test_listings))),
v AS (SELECT DISTINCT column_name, value FROM (
  UNPIVOT d ON {_STRING_COLUMNS_LIST} INTO NAME column_name VALUE value)),
n AS (SELECT DISTINCT column_name FROM
  (SELECT * FROM d UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_STRING_COLUMNS_LIST})))
  WHERE value IS NULL)
SELECT column_name, value,
  CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v
UNION ALL SELECT column_name, NULL, -1 FROM n
"""


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse one-hot indicator per listing and category column: (slot, width)."""
    df = both_sides(spark, tables_dir, ONE_HOT_COLUMNS)
    codes = fit_category_codes(df, ONE_HOT_COLUMNS, with_null=False)
    return one_hot_slots(df, codes, ONE_HOT_COLUMNS, ["sell_id", "sample"])


_ONE_HOT_LIST = ", ".join(ONE_HOT_COLUMNS)

ONE_HOT_CATEGORIES_SQL = f"""
WITH d AS (
  SELECT sell_id, 1 AS sample, {_ONE_HOT_LIST} FROM (SELECT DISTINCT * FROM train_listings)
  UNION ALL SELECT sell_id, 0, {_ONE_HOT_LIST} FROM (SELECT DISTINCT * FROM test_listings)),
l AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_ONE_HOT_LIST}))),
c AS (SELECT column_name, value,
        CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT column_name, value FROM l WHERE value IS NOT NULL)),
w AS (SELECT column_name, CAST(count(*) AS INTEGER) AS width FROM c GROUP BY column_name)
SELECT l.sell_id, l.sample, l.column_name, c.code AS slot, w.width
FROM l LEFT JOIN c ON l.column_name = c.column_name AND l.value = c.value
LEFT JOIN w ON l.column_name = w.column_name
"""


def extreme_listings(spark: SparkSession, tables_dir: str, column: str = "mileage") -> DataFrame:
    """Every stored labelled row at the column's minimum or maximum, ties included."""
    df = read_train(spark, tables_dir).select("sell_id", column)
    return extreme_rows(df, column)


EXTREME_LISTINGS_SQL = """
SELECT 'min' AS which, sell_id, mileage::DOUBLE AS value FROM train_listings
WHERE mileage = (SELECT min(mileage) FROM train_listings)
UNION ALL
SELECT 'max', sell_id, mileage::DOUBLE FROM train_listings
WHERE mileage = (SELECT max(mileage) FROM train_listings)
"""


def top_brand_listings(spark: SparkSession, tables_dir: str, column: str = "brand",
                       k: int = 10) -> DataFrame:
    """Stored labelled rows whose ``column`` value is among the ``k`` most frequent."""
    df = read_train(spark, tables_dir).select("sell_id", column, "price")
    return keep_top_k(df, column, k).select("sell_id", F.col(column).alias("value"), "price")


TOP_BRAND_LISTINGS_SQL = """
WITH top AS (SELECT brand FROM train_listings WHERE brand IS NOT NULL
             GROUP BY brand ORDER BY count(*) DESC, brand ASC LIMIT 10)
SELECT sell_id, brand AS value, price FROM train_listings WHERE brand IN (SELECT brand FROM top)
"""


def listing_sample(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` listings drawn without replacement; the same seed gives the same rows.

    Each distinct listing gets a seeded hash and the ``n`` smallest are kept:
    a top-n that holds at most ``n`` rows per partition.
    """
    df = read_train(spark, tables_dir).select("sell_id", "brand", "price").distinct()
    order = F.xxhash64(F.lit(seed), F.col("sell_id"))
    return df.orderBy(order, "sell_id").limit(n)
