"""Statistics of a target by category: box plots, value pairs and t-tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.encoding import long_values


def boxplot_stats(df: DataFrame, group: str, target: str = "price", k: float = 1.5) -> DataFrame:
    """Per group value: rows, interpolated quartiles, whiskers and outlier count.

    Whiskers are the furthest target values within k x IQR of the quartiles.
    The quartile table has one row per group and is joined back to the rows,
    then one more aggregate finds whiskers and outliers.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(target).isNotNull()) \
        .select(F.col(group).alias("value"), F.col(target).cast("double").alias("y"))
    q = rows.groupBy("value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile("y", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select("value", "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    lo = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    j = rows.join(q.select("value", lo.alias("lo"), hi.alias("hi")), "value")
    y = F.col("y")
    w = j.groupBy("value").agg(
        F.min(F.when(y >= F.col("lo"), y)).alias("lower_whisker"),
        F.max(F.when(y <= F.col("hi"), y)).alias("upper_whisker"),
        F.count_if((y < F.col("lo")) | (y > F.col("hi"))).alias("outliers"))
    return q.join(w, "value").select("value", F.col("rows").cast("long").alias("rows"), "q1",
                                     "median", "q3", "lower_whisker", "upper_whisker",
                                     F.col("outliers").cast("long").alias("outliers"))


def ranked_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, count, rank)`` of a column's non-null values, rank 1 most frequent,
    ties by value.  The window runs over the per-value counts only."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    w = Window.orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def value_pairs(ranked: DataFrame) -> DataFrame:
    """All unordered pairs ``rank_a < rank_b`` of a ranked value table.

    Each value emits the ranks above its own with ``sequence`` and finds their
    values with an equi-join on rank, so no nested-loop or cross join is
    planned and the work spreads over the partitions of the output.
    """
    k = ranked.agg(F.max("rank")).scalar()
    a = ranked.select(F.col("value").alias("value_a"), F.col("rank").alias("rank_a"))
    fan = a.where(F.col("rank_a") < k).select(
        "value_a", "rank_a", F.explode(F.sequence(F.col("rank_a") + 1, k)).alias("rank_b"))
    b = ranked.select(F.col("value").alias("value_b"), F.col("rank").alias("rank_b"))
    return fan.join(b, "rank_b").select("value_a", "value_b", "rank_a",
                                        F.col("rank_b").cast("int").alias("rank_b"))


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Two-sided p of Student's t: the regularised incomplete beta
    I(dof / (dof + t^2); dof / 2, 1 / 2), evaluated on the executors by the
    JVM's commons-math (no Python)."""
    x = dof / (dof + t * t)
    beta = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x.cast("double"), (dof / 2.0).cast("double"), F.lit(0.5))
    return beta.cast("double")


def pooled_t_tests(df: DataFrame, columns: list[str], target: str = "price",
                   alphas=(0.01, 0.05, 0.1), pairs: str = "top") -> DataFrame:
    """Two-sided pooled Student t-tests of ``target`` between category values.

    ``pairs='top'`` tests the two most frequent values of each column (ties by
    value); ``'all'`` tests every pair.  A pair is significant when p <= alpha /
    C(k, 2), k the column's number of distinct values.  Pairs with dof < 1 or
    zero pooled variance get NULL t and p and are not significant.

    Per-value moments are one grouped aggregate over the unpivoted rows; the
    pairs are then built from that per-value table (see ``value_pairs``), so
    raw rows are never paired.
    """
    lv = long_values(df.where(F.col(target).isNotNull()), columns, [target]) \
        .where(F.col("value").isNotNull())
    y = F.col(target).cast("double")
    moments = lv.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"),
        F.coalesce(F.var_samp(y), F.lit(0.0)).alias("var"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    ranked = moments.withColumn("rank", F.row_number().over(w))
    kcount = moments.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
    ranked = ranked.join(kcount, "column_name")
    a = ranked.select("column_name", "k", F.col("value").alias("value_a"),
                      F.col("rank").alias("rank_a"), F.col("n").alias("n_a"),
                      F.col("mean").alias("mean_a"), F.col("var").alias("var_a"))
    if pairs == "top":
        a = a.where(F.col("rank_a") == 1).withColumn("rank_b", F.lit(2))
    else:
        a = a.where(F.col("rank_a") < F.col("k")).select(
            "*", F.explode(F.sequence(F.col("rank_a") + 1, F.col("k"))).alias("rank_b"))
    b = ranked.select("column_name", F.col("value").alias("value_b"),
                      F.col("rank").alias("rank_b"), F.col("n").alias("n_b"),
                      F.col("mean").alias("mean_b"), F.col("var").alias("var_b"))
    p = a.join(b, ["column_name", "rank_b"])
    dof = F.col("n_a") + F.col("n_b") - 2
    pooled = ((F.col("n_a") - 1) * F.col("var_a") + (F.col("n_b") - 1) * F.col("var_b")) / dof
    valid = (dof >= 1) & (pooled > 0)
    se = F.sqrt(pooled * (1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / se)
    tested = p.select("column_name", "value_a", "value_b", "k", t.alias("t"),
                      dof.cast("long").alias("dof"))
    tested = tested.withColumn("p", F.when(F.col("t").isNotNull(),
                                           student_t_p_value(F.col("t"), F.col("dof"))))
    alpha_rows = F.explode(F.array(*[F.lit(float(x)) for x in alphas])).alias("alpha")
    out = tested.select("*", alpha_rows)
    n_pairs = F.col("k") * (F.col("k") - 1) / 2
    sig = F.coalesce(F.col("p") <= F.col("alpha") / n_pairs, F.lit(False))
    return out.select("column_name", "value_a", "value_b", "alpha", "t", "dof", "p",
                      sig.alias("significant"))


def unseen_values(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Test values absent from train per column (null counts as a value).

    ``(column_name, value, unseen, train_distinct, test_distinct, more_in_test)``;
    columns with nothing unseen are absent.  The set difference is null-safe.
    """
    tv = long_values(train, columns).distinct()
    sv = long_values(test, columns).distinct()
    new = sv.subtract(tv)
    tcount = tv.groupBy("column_name").agg(F.count(F.lit(1)).alias("train_distinct"))
    scount = sv.groupBy("column_name").agg(F.count(F.lit(1)).alias("test_distinct"))
    ncount = new.groupBy("column_name").agg(F.count(F.lit(1)).alias("unseen"))
    return (new.join(ncount, "column_name").join(tcount, "column_name", "left")
            .join(scount, "column_name", "left")
            .select("column_name", "value", F.col("unseen").cast("long"),
                    F.coalesce("train_distinct", F.lit(0)).cast("long").alias("train_distinct"),
                    F.col("test_distinct").cast("long"),
                    (F.col("test_distinct") > F.coalesce("train_distinct", F.lit(0)))
                    .alias("more_in_test")))
