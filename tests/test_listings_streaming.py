import os
import random

import pandas as pd
from pyspark.sql import functions as F
from pricewise.plans.training import TRAINING_CURVE_SUMMARY_SQL, training_curve_summary
from pricewise.streaming.ingest import run_ingest
from pricewise.streaming.monitor import run_monitor


def _split_table(spark, src, name, out_dir, pieces, seed):
    """Copy a table's rows into several files in a new order (arrival simulation)."""
    pdf = spark.read.parquet(src).toPandas()
    idx = list(range(len(pdf)))
    random.Random(seed).shuffle(idx)
    os.makedirs(out_dir, exist_ok=True)
    files = []
    for k in range(pieces):
        part = pdf.iloc[idx[k::pieces]]
        path = os.path.join(out_dir, f"{name}_{k:03d}.parquet")
        files.append((path, part))
    return files


def test_monitor_matches_batch_summary_with_late_rows(spark, sf001, scratch):
    logs = _split_table(spark, sf001 + "/training_history.parquet", "training_history",
                        scratch + "/logs", 5, 3)
    work = scratch + "/mon"
    for path, part in logs[:3]:
        part.to_parquet(path, coerce_timestamps="us")
    run_monitor(spark, scratch + "/logs", work + "/updates", work + "/ckpt",
                glob="training_history*.parquet", files_per_batch=1)
    for path, part in logs[3:]:
        part.to_parquet(path, coerce_timestamps="us")
    got = run_monitor(spark, scratch + "/logs", work + "/updates", work + "/ckpt",
                      glob="training_history*.parquet", files_per_batch=2)
    want = training_curve_summary(spark, sf001)
    norm = lambda df: sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v)
                                   for v in r) for r in df.collect())
    assert norm(got) == norm(want)
