"""Training-log jobs: best validation epoch and the early-stopping point per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.models.history import curve_summary, latest_epochs
from pricewise.sources.tables import read_table


def training_curve_summary(spark: SparkSession, tables_dir: str, patience: int = 85) -> DataFrame:
    """Per training run: epochs logged, the best validation epoch and its metrics,
    and the epoch at which early stopping with ``patience`` would halt."""
    history = read_table(spark, tables_dir, "training_history")
    return curve_summary(latest_epochs(history), patience)


TRAINING_CURVE_SUMMARY_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch
                                                       ORDER BY logged_at DESC) AS rn
                          FROM training_history) WHERE rn = 1),
v AS (SELECT run_id, epoch, val_MAPE, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS vi,
        min(val_MAPE) OVER (PARTITION BY run_id ORDER BY epoch
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
      FROM k WHERE val_MAPE IS NOT NULL),
g AS (SELECT *, vi - max(CASE WHEN prev_min IS NULL OR val_MAPE < prev_min THEN vi END)
        OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS gap FROM v),
s AS (SELECT run_id, min(epoch) FILTER (WHERE gap >= 85) AS stop_epoch FROM g GROUP BY run_id),
b AS (SELECT run_id, min(val_MAPE) AS best_val_mape FROM v GROUP BY run_id),
be AS (SELECT v.run_id, min(v.epoch) AS best_epoch FROM v JOIN b ON v.run_id = b.run_id
       AND v.val_MAPE = b.best_val_mape GROUP BY v.run_id),
r AS (SELECT run_id, any_value(model_name) AS model_name, count(*) AS epochs FROM k GROUP BY run_id)
SELECT r.run_id, r.model_name, r.epochs, be.best_epoch, b.best_val_mape,
       k.MAPE AS train_mape_at_best, s.stop_epoch
FROM r LEFT JOIN b ON r.run_id = b.run_id LEFT JOIN be ON r.run_id = be.run_id
LEFT JOIN k ON k.run_id = be.run_id AND k.epoch = be.best_epoch
LEFT JOIN s ON r.run_id = s.run_id
"""
