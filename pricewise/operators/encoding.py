"""Feature encoding: z-scores, category codes and one-hot slots.

Fitted state is a small DataFrame (statistics or a code table), so fitting
and applying are separate steps: fit on any rows (all, or train only), apply
to any rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_standardizer(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row of mean and population deviation per column (``m_<c>``, ``s_<c>``)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    return df.agg(*aggs)


def apply_standardizer(df: DataFrame, stats: DataFrame, columns: list[str],
                       prefix: str = "z_") -> DataFrame:
    """Add ``<prefix><c>`` = (x - mean) / deviation; a constant column gives 0.

    The one-row ``stats`` frame enters as a single struct-valued scalar
    subquery, computed once and reused by every column, so no join is planned.
    """
    out = df
    row = stats.select(F.struct(*stats.columns)).scalar()
    for c in columns:
        m = row[f"m_{c}"]
        s = row[f"s_{c}"]
        x = F.col(c).cast("double")
        z = F.when(x.isNull(), F.lit(None).cast("double")) \
            .when(s == 0, F.lit(0.0)) \
            .otherwise((x - m) / s)
        out = out.withColumn(f"{prefix}{c}", z)
    return out


def standardize(df: DataFrame, columns: list[str], prefix: str = "z_") -> DataFrame:
    return apply_standardizer(df, fit_standardizer(df, columns), columns, prefix)


def long_values(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` (cast to string) into ``(keys..., column_name, value)``."""
    keys = keys or []
    return df.select(*keys, *[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot(keys, columns, "column_name", "value")


def fit_category_codes(df: DataFrame, columns: list[str], with_null: bool = True) -> DataFrame:
    """Code table ``(column_name, value, code)``: distinct non-null values get
    0, 1, 2, ... in code-point order; a null value, when present, gets -1.

    Distinct values are found with one shuffle of (column, value) pairs that
    combines map-side; the ranking window is partitioned by column, over the
    distinct values of a category column only.
    """
    values = long_values(df, columns).distinct()
    ranked = values.where(F.col("value").isNotNull()).withColumn(
        "code", (F.dense_rank().over(Window.partitionBy("column_name").orderBy("value")) - 1)
        .cast("int"))
    if not with_null:
        return ranked
    nulls = values.where(F.col("value").isNull()).withColumn("code", F.lit(-1))
    return ranked.unionByName(nulls)


def one_hot_slots(df: DataFrame, codes: DataFrame, columns: list[str],
                  keys: list[str]) -> DataFrame:
    """Sparse one-hot: ``(keys..., column_name, slot, width)`` per row and column.

    ``slot`` is the value's code (NULL for a null or unseen value: all
    indicators zero) and ``width`` the column's number of distinct non-null
    values.  The code table has one row per category value and is joined on
    (column, value); adaptive execution broadcasts it when small.
    """
    known = codes.where(F.col("code") >= 0)
    widths = known.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("width"))
    lv = long_values(df, columns, keys)
    coded = lv.join(known.select("column_name", "value", F.col("code").alias("slot")),
                    ["column_name", "value"], "left")
    return coded.join(widths, "column_name", "left").select(*keys, "column_name", "slot", "width")
