"""Streaming training monitor: the best validation epoch of every run, kept current.

Training logs arrive as files, in any order and late; a restarted run logs
some epochs again with a later ``logged_at``.  ``applyInPandasWithState``
keeps, per run, the latest row of each epoch (a run's state is bounded by its
number of epochs) and emits the run's summary whenever new rows for it
arrive.  Each micro-batch's updates are written to their own folder, so a
replayed batch overwrites its own output; the current summary of a run is
its update from the latest batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

HISTORY_SCHEMA = ("run_id bigint, model_name string, epoch int, logged_at timestamp, "
                  "loss double, val_loss double, MAPE double, val_MAPE double")
SUMMARY_SCHEMA = ("run_id bigint, model_name string, epochs bigint, best_epoch int, "
                  "best_val_mape double, train_mape_at_best double, stop_epoch int")
STATE_SCHEMA = ("model_name string, epochs array<int>, logged array<bigint>, "
                "mape array<double>, val array<double>")


def summarize_run(epochs: pd.DataFrame, patience: int) -> tuple:
    """Summary of one run from its kept epochs (epoch, MAPE, val_MAPE), as in
    the batch summary: first best epoch, and the first validated epoch with
    ``patience`` validated epochs since the last strict improvement."""
    e = epochs.sort_values("epoch")
    v = e[e["val_MAPE"].notna()]
    best_epoch = best_val = train_at_best = stop = None
    if len(v):
        vals = v["val_MAPE"].to_numpy()
        i = int(np.argmin(vals))
        best_epoch, best_val = int(v["epoch"].iloc[i]), float(vals[i])
        train_at_best = v["MAPE"].iloc[i]
        train_at_best = None if pd.isna(train_at_best) else float(train_at_best)
        best_so_far, last_improved = np.inf, 0
        for k, val in enumerate(vals):
            if val < best_so_far:
                best_so_far, last_improved = val, k
            elif k - last_improved >= patience:
                stop = int(v["epoch"].iloc[k])
                break
    return len(e), best_epoch, best_val, train_at_best, stop


def _update(patience):
    def update(key, batches, state):
        if state.exists:
            model, ep, lg, mp, vl = state.get
            kept = pd.DataFrame({"epoch": list(ep), "logged": list(lg), "MAPE": list(mp),
                                 "val_MAPE": list(vl)})
        else:
            model, kept = None, pd.DataFrame(columns=["epoch", "logged", "MAPE", "val_MAPE"])
        parts = [kept]
        for pdf in batches:
            if model is None and len(pdf):
                model = pdf["model_name"].iloc[0]
            parts.append(pd.DataFrame({
                "epoch": pdf["epoch"].astype("int64"),
                "logged": pd.to_datetime(pdf["logged_at"]).astype("int64"),
                "MAPE": pdf["MAPE"].astype("float64"),
                "val_MAPE": pdf["val_MAPE"].astype("float64")}))
        merged = pd.concat([p for p in parts if len(p)], ignore_index=True)
        merged = merged.sort_values(["epoch", "logged"]).drop_duplicates("epoch", keep="last")
        state.update((model, merged["epoch"].astype(int).tolist(),
                      merged["logged"].astype("int64").tolist(),
                      merged["MAPE"].astype(float).tolist(),
                      [None if pd.isna(x) else float(x) for x in merged["val_MAPE"]]))
        n, best_epoch, best_val, train_at_best, stop = summarize_run(merged, patience)
        yield pd.DataFrame([{"run_id": key[0], "model_name": model, "epochs": n,
                             "best_epoch": best_epoch, "best_val_mape": best_val,
                             "train_mape_at_best": train_at_best, "stop_epoch": stop}])
    return update


def run_summaries(logs: DataFrame, patience: int = 85) -> DataFrame:
    """A streaming frame of per-run summary updates."""
    return logs.groupBy("run_id").applyInPandasWithState(
        _update(patience), SUMMARY_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_monitor(spark: SparkSession, logs_dir: str, updates_dir: str, checkpoint_dir: str,
                  glob: str = "*.parquet", patience: int = 85, files_per_batch: int | None = None,
                  available_now: bool = True):
    """Start the monitor over the files of ``logs_dir``, or folders of part files, whose name fits ``glob``."""
    reader = spark.readStream.schema(HISTORY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    summaries = run_summaries(reader.parquet(f"{logs_dir}/{glob}"), patience)

    def write_batch(batch: DataFrame, batch_id: int):
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{updates_dir}/batch={batch_id}")

    writer = summaries.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_summaries(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest update of every run."""
    updates = spark.read.parquet(updates_dir)
    latest = Window.partitionBy("run_id").orderBy(F.desc("batch_id"))
    return updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1") \
        .select("run_id", "model_name", "epochs", "best_epoch", "best_val_mape",
                "train_mape_at_best", "stop_epoch")


def run_monitor(spark: SparkSession, logs_dir: str, updates_dir: str, checkpoint_dir: str,
                **options) -> DataFrame:
    """Process every log file available now, then return the current summaries."""
    start_monitor(spark, logs_dir, updates_dir, checkpoint_dir, **options).awaitTermination()
    return current_summaries(spark, updates_dir)
