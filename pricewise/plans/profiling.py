"""Profiling jobs: what the labelled and unlabelled listing tables look like.

Each report is a small DataFrame built from one or two aggregates per table,
so its cost is a scan of the table whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.numbers import log1p_value
from pricewise.operators import profiling as PR
from pricewise.operators.stats import (boxplot_stats, pooled_t_tests, ranked_values,
                                       unseen_values, value_pairs)
from pricewise.operators.cleaning import keep_top_k
from pricewise.sources.tables import (CATEGORY_COLUMNS, NUMERIC_COLUMNS, TEST_TABLE, TRAIN_TABLE,
                                      read_table, read_test, read_train, string_columns)

SIDES = (("train", TRAIN_TABLE), ("test", TEST_TABLE))


def _per_side(spark, tables_dir, fn) -> DataFrame:
    """``fn`` of each side with the columns and types that its files have."""
    out = None
    for side, table in SIDES:
        part = fn(read_table(spark, tables_dir, table)).select(F.lit(side).alias("side"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def _numeric(df: DataFrame) -> list[str]:
    return [c for c in NUMERIC_COLUMNS if c in df.columns]


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side: row count and, per column, its type and non-null count."""
    return _per_side(spark, tables_dir, PR.column_profile)


def _sql_per_column(template: str, columns_by_side: dict) -> str:
    parts = []
    for side, cols in columns_by_side.items():
        for c, t in cols:
            parts.append(template.format(side=side, col=c, typ=t,
                                         table=f"{side}_listings"))
    return "\nUNION ALL\n".join(parts)


_TRAIN_COLS = [("sell_id", "bigint"), ("bodyType", "string"), ("brand", "string"),
               ("color", "string"), ("description", "string"), ("engineDisplacement", "string"),
               ("enginePower", "string"), ("fuelType", "string"), ("mileage", "bigint"),
               ("modelDate", "int"), ("model_info", "string"), ("name", "string"),
               ("numberOfDoors", "int"), ("price", "double"), ("productionDate", "int"),
               ("vehicleConfiguration", "string"), ("vehicleTransmission", "string"),
               ("owners", "string"), ("ownership", "string"), ("title_doc", "string"),
               ("drive", "string"), ("wheel", "string")]
_SIDE_COLS = {"train": _TRAIN_COLS, "test": [c for c in _TRAIN_COLS if c[0] != "price"]}

COLUMN_PROFILE_SQL = _sql_per_column(
    "SELECT '{side}' AS side, '{col}' AS column_name, '{typ}' AS data_type, "
    "count(\"{col}\") AS non_null, count(*) AS rows FROM {table}", _SIDE_COLS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side, the columns that have nulls and how many."""
    return _per_side(spark, tables_dir, PR.null_counts)


NULL_COUNTS_SQL = "SELECT * FROM (" + _sql_per_column(
    "SELECT '{side}' AS side, '{col}' AS column_name, count(*) - count(\"{col}\") AS nulls "
    "FROM {table}", _SIDE_COLS) + ") WHERE nulls > 0"


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side, the exact number of distinct non-null values of every column."""
    return _per_side(spark, tables_dir, PR.distinct_counts)


DISTINCT_COUNTS_SQL = _sql_per_column(
    "SELECT '{side}' AS side, '{col}' AS column_name, count(DISTINCT \"{col}\") AS distinct "
    "FROM {table}", _SIDE_COLS)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side, sketch estimates of distinct non-null values (1% standard error)."""
    return _per_side(spark, tables_dir, PR.approx_distinct_counts)


def cardinality_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled-table column classed by its distinct count; all-null columns absent."""
    d = PR.distinct_counts(read_table(spark, tables_dir, TRAIN_TABLE)).where(F.col("distinct") > 0)
    return d.withColumn("class", PR.cardinality_class(F.col("distinct")))


CARDINALITY_CLASSES_SQL = """
SELECT column_name, "distinct",
  CASE WHEN "distinct" <= 2 THEN 'binary' WHEN "distinct" <= 20 THEN 'categorical'
       WHEN "distinct" <= 50 THEN 'large_categorical' ELSE 'other' END AS class
FROM (""" + _sql_per_column(
    "SELECT '{col}' AS column_name, count(DISTINCT \"{col}\") AS \"distinct\" FROM {table}",
    {"train": _TRAIN_COLS}) + ") WHERE \"distinct\" > 0"


def cardinality_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared columns have more distinct values in test than in train."""
    train, test = (read_table(spark, tables_dir, table) for _, table in SIDES)
    shared = [c for c in train.columns if c in test.columns]
    a = PR.distinct_counts(train, shared).withColumnRenamed("distinct", "train_distinct")
    b = PR.distinct_counts(test, shared).withColumnRenamed("distinct", "test_distinct")
    j = a.join(b, "column_name")
    return j.agg(F.count(F.lit(1)).alias("compared"),
                 F.count_if(F.col("test_distinct") > F.col("train_distinct")).alias("more_in_test"))


CARDINALITY_COMPARE_SQL = """
WITH tr AS (""" + _sql_per_column(
    "SELECT '{col}' AS column_name, count(DISTINCT \"{col}\") AS d FROM {table}",
    {"train": _SIDE_COLS["test"]}) + """),
te AS (""" + _sql_per_column(
    "SELECT '{col}' AS column_name, count(DISTINCT \"{col}\") AS d FROM {table}",
    {"test": _SIDE_COLS["test"]}) + """)
SELECT count(*) AS compared, count(*) FILTER (WHERE te.d > tr.d) AS more_in_test
FROM tr JOIN te ON tr.column_name = te.column_name
"""


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each numeric column."""
    df = read_train(spark, tables_dir)
    return PR.numeric_summary(df, _numeric(df))


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM train_listings"
    for c in NUMERIC_COLUMNS)


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side and numeric column: interquartile fences and outlier verdicts."""
    return _per_side(spark, tables_dir, lambda df: PR.iqr_outliers(df, _numeric(df)))


IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{side}' AS side, '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS low_fence, "
    f"q3 + 1.5 * (q3 - q1) AS high_fence, mn < q1 - 1.5 * (q3 - q1) AS low_outliers, "
    f"mx > q3 + 1.5 * (q3 - q1) AS high_outliers FROM (SELECT "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3, "
    f"min({c}::DOUBLE) AS mn, max({c}::DOUBLE) AS mx FROM {side}_listings)"
    for side in ("train", "test") for c in NUMERIC_COLUMNS if not (side == "test" and c == "price"))


def step_histogram(spark: SparkSession, tables_dir: str, column: str = "mileage",
                   step: float | None = None) -> DataFrame:
    """Counts of a numeric column in fixed-width bins starting at its minimum."""
    return PR.step_histogram(read_train(spark, tables_dir).select(column), column, step)


STEP_HISTOGRAM_SQL = """
WITH v AS (SELECT mileage::DOUBLE AS v FROM train_listings WHERE mileage IS NOT NULL),
b AS (SELECT min(v) AS lo, greatest(floor((max(v) - min(v)) / 100), 1) AS st FROM v)
SELECT CAST(floor((v - lo) / st) AS BIGINT) AS bin, lo + floor((v - lo) / st) * st AS lower,
       count(*) AS count
FROM v CROSS JOIN b GROUP BY ALL
"""


def raw_log_histograms(spark: SparkSession, tables_dir: str, bins: int = 25) -> DataFrame:
    """For every numeric column, equal-width bins of x and of ln(1 + x)."""
    df = read_train(spark, tables_dir)
    cols = _numeric(df)
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot([], cols, "column_name", "x").where(F.col("x").isNotNull())
    both = long.select("column_name", F.explode(F.array(
        F.struct(F.lit("raw").alias("scale"), F.col("x").alias("v")),
        F.struct(F.lit("log").alias("scale"), log1p_value(F.col("x")).alias("v")))).alias("s")) \
        .select("column_name", "s.scale", "s.v")
    return PR.equal_width_bins(both, ["column_name", "scale"], bins) \
        .select("column_name", "scale", "bin", F.col("count").cast("long").alias("count"))


RAW_LOG_HISTOGRAMS_SQL = """
WITH x AS (
  SELECT column_name, x FROM (SELECT mileage::DOUBLE AS mileage, modelDate::DOUBLE AS modelDate,
    numberOfDoors::DOUBLE AS numberOfDoors, price, productionDate::DOUBLE AS productionDate
    FROM train_listings)
  UNPIVOT (x FOR column_name IN (mileage, modelDate, numberOfDoors, price, productionDate))),
v AS (SELECT column_name, 'raw' AS scale, x AS v FROM x
      UNION ALL SELECT column_name, 'log', ln(1 + x) FROM x WHERE x > -1),
b AS (SELECT column_name, scale, min(v) AS lo, max(v) AS hi FROM v GROUP BY ALL)
SELECT v.column_name, v.scale,
  CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor(25 * (v - lo) / (hi - lo)), 24) END AS INTEGER) AS bin,
  count(*) AS count
FROM v JOIN b ON v.column_name = b.column_name AND v.scale = b.scale GROUP BY ALL
"""


def log_histogram(spark: SparkSession, tables_dir: str, column: str = "price",
                  offset: float = 0.0, step: float = 0.1) -> DataFrame:
    """Counts of ln(offset + x) in fixed-step bins from the smallest log value."""
    x = F.col(column).cast("double")
    v = F.when(x + offset > 0, F.log(x + F.lit(offset)))
    vals = read_train(spark, tables_dir).select(v.alias("v"))
    return PR.step_histogram(vals, "v", step)


LOG_HISTOGRAM_SQL = """
WITH v AS (SELECT ln(0 + price) AS v FROM train_listings WHERE price IS NOT NULL AND 0 + price > 0),
b AS (SELECT min(v) AS lo FROM v)
SELECT CAST(floor((v - lo) / 0.1) AS BIGINT) AS bin, lo + floor((v - lo) / 0.1) * 0.1 AS lower,
       count(*) AS count
FROM v CROSS JOIN b GROUP BY ALL
"""


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and frequency rank of every value of each category column."""
    df = read_train(spark, tables_dir)
    return PR.value_counts(df, string_columns(df))


_CAT_LIST = ", ".join(CATEGORY_COLUMNS)

CATEGORY_VALUE_COUNTS_SQL = f"""
WITH l AS (SELECT column_name, value FROM train_listings
           UNPIVOT (value FOR column_name IN ({_CAT_LIST}))),
c AS (SELECT column_name, value, count(*) AS count FROM l GROUP BY ALL)
SELECT column_name, value, count,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM c
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, pairwise-complete rows."""
    df = read_train(spark, tables_dir)
    return PR.correlation_matrix(df, _numeric(df))


def _corr_sql(expr: str) -> str:
    cols = NUMERIC_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            xa, xb = expr.format(c=a), expr.format(c=b)
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp(x) = 0 OR "
                f"stddev_samp(y) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, "
                f"covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END AS corr "
                f"FROM (SELECT {xa} AS x, {xb} AS y FROM train_listings) "
                f"WHERE x IS NOT NULL AND y IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql("{c}::DOUBLE")


def log_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation matrix on ln(1 + x); values of -1 or below count as null."""
    df = read_train(spark, tables_dir)
    cols = _numeric(df)
    logged = df.select(*[log1p_value(F.col(c)).alias(c) for c in cols])
    return PR.correlation_matrix(logged, cols)


LOG_CORRELATION_MATRIX_SQL = _corr_sql("CASE WHEN {c} > -1 THEN ln(1 + {c}::DOUBLE) END")


def price_boxplot_stats(spark: SparkSession, tables_dir: str, column: str = "brand",
                        k: int = 10) -> DataFrame:
    """Box-plot figures of price for the ``k`` most frequent values of ``column``."""
    df = read_train(spark, tables_dir).select(column, "price")
    return boxplot_stats(keep_top_k(df, column, k), column, "price")


PRICE_BOXPLOT_STATS_SQL = """
WITH top AS (SELECT brand FROM train_listings WHERE brand IS NOT NULL
             GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 10),
r AS (SELECT brand AS value, price FROM train_listings
      WHERE brand IN (SELECT brand FROM top) AND price IS NOT NULL),
q AS (SELECT value, count(*) AS rows, quantile_cont(price, 0.25) AS q1,
             quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
      FROM r GROUP BY value)
SELECT q.value, q.rows, q.q1, q.median, q.q3,
  min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM r JOIN q ON r.value = q.value
GROUP BY q.value, q.rows, q.q1, q.median, q.q3
"""


def category_pairs(spark: SparkSession, tables_dir: str, column: str = "brand") -> DataFrame:
    """All unordered pairs of a column's values, in frequency order."""
    df = read_train(spark, tables_dir).select(column)
    return value_pairs(ranked_values(df, column))


CATEGORY_PAIRS_SQL = """
WITH r AS (SELECT brand AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, brand) AS INTEGER) AS rank
           FROM train_listings WHERE brand IS NOT NULL GROUP BY brand)
SELECT a.value AS value_a, b.value AS value_b, a.rank AS rank_a, b.rank AS rank_b
FROM r a JOIN r b ON a.rank < b.rank
"""


def category_price_ttest(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                         alphas=(0.01, 0.05, 0.1), pairs: str = "top") -> DataFrame:
    """Pooled two-sided t-tests of price between category values, Bonferroni-corrected."""
    df = read_train(spark, tables_dir)
    cols = columns or string_columns(df)
    return pooled_t_tests(df.select(*cols, "price"), cols, "price", alphas, pairs)


def unseen_test_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category column, test values never seen in the labelled listings."""
    train, test = read_train(spark, tables_dir), read_test(spark, tables_dir)
    cols = [c for c in string_columns(test) if c in train.columns]
    return unseen_values(train.select(*cols), test.select(*cols), cols)


UNSEEN_TEST_CATEGORIES_SQL = f"""
WITH tv AS (SELECT DISTINCT column_name, value FROM train_listings
            UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_CAT_LIST}))),
sv AS (SELECT DISTINCT column_name, value FROM test_listings
       UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_CAT_LIST}))),
n AS (SELECT * FROM sv EXCEPT SELECT * FROM tv),
tc AS (SELECT column_name, count(*) AS c FROM tv GROUP BY ALL),
sc AS (SELECT column_name, count(*) AS c FROM sv GROUP BY ALL),
nc AS (SELECT column_name, count(*) AS c FROM n GROUP BY ALL)
SELECT n.column_name, n.value, nc.c AS unseen, coalesce(tc.c, 0) AS train_distinct,
       sc.c AS test_distinct, sc.c > coalesce(tc.c, 0) AS more_in_test
FROM n JOIN nc USING (column_name) LEFT JOIN tc USING (column_name) LEFT JOIN sc USING (column_name)
"""


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored columns of the two sides compared: presence on each side and type equality."""
    train, test = (read_table(spark, tables_dir, table) for _, table in SIDES)
    a = {f.name: f.dataType for f in train.schema.fields}
    b = {f.name: f.dataType for f in test.schema.fields}
    rows = [(n, n in a, n in b, n in a and n in b and a[n] == b[n])
            for n in list(dict.fromkeys(list(a) + list(b)))]
    return spark.createDataFrame(
        rows, "column_name string, in_train boolean, in_test boolean, same_type boolean")


SCHEMA_DIFF_SQL = """
WITH a AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM train_listings)),
b AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM test_listings))
SELECT coalesce(a.column_name, b.column_name) AS column_name, a.column_name IS NOT NULL AS in_train,
       b.column_name IS NOT NULL AS in_test, coalesce(a.column_type = b.column_type, false) AS same_type
FROM a FULL OUTER JOIN b ON a.column_name = b.column_name
"""


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per brand: row count and sketch quartiles of price (rank error 1 / accuracy)."""
    df = read_train(spark, tables_dir).where(F.col("price").isNotNull() & F.col("brand").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return df.groupBy("brand").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "brand", "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"))
