"""Training histories: the best iteration and the early-stopping point.

A history is a table of (run, epoch, train metric, validation metric) rows.
All windows are partitioned by run, so one task holds one run's epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_epochs(history: DataFrame, run: str = "run_id", epoch: str = "epoch",
                  logged: str = "logged_at") -> DataFrame:
    """One row per (run, epoch): the one logged last (a restarted run re-logs epochs).

    A grouped ``max_by`` combines map-side, so no window over raw rows is needed.
    """
    cols = [c for c in history.columns if c not in (run, epoch)]
    best = history.groupBy(run, epoch).agg(
        F.max_by(F.struct(*cols), F.col(logged)).alias("_row"))
    return best.select(run, epoch, *[F.col(f"_row.{c}").alias(c) for c in cols])


def curve_summary(epochs: DataFrame, patience: int = 85, run: str = "run_id",
                  epoch: str = "epoch", val: str = "val_MAPE", train: str = "MAPE",
                  model: str = "model_name") -> DataFrame:
    """Per run: epochs, best_epoch, best_val_mape, train_mape_at_best, stop_epoch.

    ``best_epoch`` is the first epoch with the lowest validation metric.
    ``stop_epoch`` is the first validated epoch at which ``patience`` validated
    epochs have passed since the last strict improvement (NULL if never).
    """
    validated = epochs.where(F.col(val).isNotNull())
    w = Window.partitionBy(run).orderBy(epoch)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = (validated.withColumn("_vi", F.row_number().over(w))
         .withColumn("_prev_min", F.min(val).over(before)))
    improved = F.col("_prev_min").isNull() | (F.col(val) < F.col("_prev_min"))
    v = v.withColumn("_gap", F.col("_vi") - F.max(F.when(improved, F.col("_vi"))).over(upto))
    per_run = v.groupBy(run).agg(
        F.min(F.struct(F.col(val), F.col(epoch), F.col(train))).alias("_best"),
        F.min(F.when(F.col("_gap") >= patience, F.col(epoch))).alias("stop_epoch"))
    counts = epochs.groupBy(run).agg(F.first(model).alias(model),
                                     F.count(F.lit(1)).alias("epochs"))
    return counts.join(per_run, run, "left").select(
        run, model, "epochs", F.col("_best")[epoch].alias("best_epoch"),
        F.col("_best")[val].alias("best_val_mape"),
        F.col("_best")[train].alias("train_mape_at_best"), "stop_epoch")
