"""Data-quality and distribution profiles of a table.

Each profile scans the table once, whatever the number of columns: per-column
statistics are computed in one aggregate (map-side combined) and then
unpivoted into long form.  Column names and types come from the schema.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.encoding import long_values


def _unpivot_one_row(row: DataFrame, names: list[str], value_name: str) -> DataFrame:
    return row.unpivot([], names, "column_name", value_name)


def _type_of(df: DataFrame):
    mapping = []
    for f in df.schema.fields:
        mapping += [F.lit(f.name), F.lit(f.dataType.simpleString())]
    return F.element_at(F.create_map(*mapping), F.col("column_name"))


def column_profile(df: DataFrame) -> DataFrame:
    """``(column_name, data_type, non_null, rows)`` per column, in one scan."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(c)).alias(c) for c in cols])
    out = row.unpivot(["__rows"], cols, "column_name", "non_null")
    return out.select("column_name", _type_of(df).alias("data_type"),
                      F.col("non_null").cast("long").alias("non_null"),
                      F.col("__rows").cast("long").alias("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, nulls)`` for the columns that have nulls (empty strings are values)."""
    cols = df.columns
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot_one_row(row, cols, "nulls").where(F.col("nulls") > 0)


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact ``(column_name, distinct)`` over non-null values, in one shuffle.

    The table is unpivoted to (column, value) pairs, made distinct with a
    map-side partial aggregate, then counted per column.  Values compare as
    their exact text (case, spaces and code points matter).
    """
    cols = columns or df.columns
    pairs = long_values(df, cols).where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    # Columns without any value still get a row, with 0.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(F.broadcast(counts), "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01,
                           columns: list[str] | None = None) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column.

    The table is unpivoted to (column, value) pairs and one sketch is kept
    per column group: each partition ships one small sketch per column, and
    the aggregate stays narrow however many columns there are (one wide
    aggregate of many high-precision sketches has a very large buffer).  With
    ``rsd`` 0.01 the standard error is 1%, well inside 5%; a column without
    values estimates exactly 0.
    """
    cols = columns or df.columns
    est = long_values(df, cols).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return est.select("column_name", F.col("approx_distinct").cast("double"))


def cardinality_class(distinct):
    return (F.when(distinct <= 2, F.lit("binary"))
            .when(distinct <= 20, F.lit("categorical"))
            .when(distinct <= 50, F.lit("large_categorical"))
            .otherwise(F.lit("other")))


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column, one scan."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
            F.max(x).alias("max")).alias(c))
    row = df.agg(*aggs)
    long = row.unpivot([], columns, "column_name", "s")
    return long.select("column_name", F.col("s.count").alias("count"), F.col("s.mean").alias("mean"),
                       F.col("s.std").alias("std"), F.col("s.min").alias("min"),
                       F.col("s.q")[0].alias("p25"), F.col("s.q")[1].alias("p50"),
                       F.col("s.q")[2].alias("p75"), F.col("s.max").alias("max"))


def iqr_outliers(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Interquartile fences and whether the minimum or maximum lies strictly outside."""
    s = numeric_summary(df, columns)
    iqr = F.col("p75") - F.col("p25")
    return (s.select("column_name", F.col("p25").alias("q1"), F.col("p75").alias("q3"),
                     (F.col("p25") - k * iqr).alias("low_fence"),
                     (F.col("p75") + k * iqr).alias("high_fence"), "min", "max")
            .select("column_name", "q1", "q3", "low_fence", "high_fence",
                    (F.col("min") < F.col("low_fence")).alias("low_outliers"),
                    (F.col("max") > F.col("high_fence")).alias("high_outliers")))


def step_histogram(values: DataFrame, column: str, step: float | None = None) -> DataFrame:
    """Fixed-width bins from the minimum: ``(bin, lower, count)`` for non-empty bins.

    ``step`` defaults to floor((max - min) / 100), at least 1.  Bounds are one
    struct-valued scalar subquery; the maximum is counted like every other value.
    """
    x = F.col(column).cast("double")
    vals = values.select(x.alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.struct(
        F.min("v").alias("lo"),
        F.greatest(F.floor((F.max("v") - F.min("v")) / 100), F.lit(1)).cast("double")
        .alias("st"))).scalar()
    lo = bounds["lo"]
    st = bounds["st"] if step is None else F.lit(float(step))
    binned = vals.select(F.floor((F.col("v") - lo) / st).alias("bin"))
    return binned.groupBy("bin").count().select(
        F.col("bin").cast("long").alias("bin"), (lo + F.col("bin") * st).alias("lower"),
        F.col("count").cast("long").alias("count"))


def equal_width_bins(long: DataFrame, groups: list[str], bins: int = 25) -> DataFrame:
    """Count ``v`` in ``bins`` equal-width bins over [min, max] per group.

    The per-group bounds table has one row per group (a bounded size), so it
    is broadcast to the rows.  The maximum lands in the last bin; a constant
    group puts everything in bin 0.
    """
    vals = long.where(F.col("v").isNotNull())
    bounds = vals.groupBy(*groups).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    j = vals.join(F.broadcast(bounds), groups)
    width = F.col("hi") - F.col("lo")
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor(F.lit(bins) * (F.col("v") - F.col("lo")) / width), F.lit(bins - 1)))
    return j.select(*groups, b.cast("int").alias("bin")).groupBy(*groups, "bin").count()


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, count, rank)``: rank 1 is most frequent, ties by value.

    Counts combine map-side; the ranking window runs over the (value, count)
    table of each category column, not over raw rows.
    """
    counts = (long_values(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").count())
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows, one scan.

    NULL when fewer than two complete rows remain or either column is
    constant on them; clamped to [-1, 1] against rounding.
    """
    aggs = []
    names = []
    for a, b in [(a, b) for a, b in combinations(columns, 2)] + [(c, c) for c in columns]:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xa, ya = F.when(both, x), F.when(both, y)
        r = F.try_divide(F.covar_samp(xa, ya), F.stddev_samp(xa) * F.stddev_samp(ya))
        name = f"{a}\u0001{b}"
        names.append(name)
        # least/greatest skip NULLs, so clamp only defined values.
        aggs.append(F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
                    .alias(name))
    row = df.agg(*aggs)
    long = row.unpivot([], names, "pair", "corr")
    parts = F.split(F.col("pair"), "\u0001")
    upper = long.select(parts[0].alias("col_a"), parts[1].alias("col_b"), "corr")
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return upper.unionByName(lower)
