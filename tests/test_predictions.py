import pytest
from pyspark.sql import functions as F

from pricewise.models.history import curve_summary, latest_epochs
from pricewise.plans import predictions as P
from pricewise.plans import training as T
from tests.oracle import assert_matches_sql

ORACLE_CASES = [
    (P.blended_submission, P.BLENDED_SUBMISSION_SQL),
    (P.blended_rounded_submission, P.BLENDED_ROUNDED_SUBMISSION_SQL),
    (P.submission_files, P.SUBMISSION_FILES_SQL),
    (P.holdout_model_errors, P.HOLDOUT_MODEL_ERRORS_SQL),
    (P.rounding_gain, P.ROUNDING_GAIN_SQL),
    (P.holdout_model_comparison, P.HOLDOUT_MODEL_COMPARISON_SQL),
    (T.training_curve_summary, T.TRAINING_CURVE_SUMMARY_SQL),
]
IDS = [q.__name__ for q, _ in ORACLE_CASES]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_submission_files_are_written_per_model(spark, sf001, scratch):
    out = scratch + "/subs"
    P.submission_files(spark, sf001, out_dir=out)
    import glob
    import os
    raw_models = sorted(os.path.basename(p) for p in glob.glob(out + "/raw/model_name=*"))
    assert raw_models and raw_models == sorted(os.path.basename(p) for p in glob.glob(out + "/rounded/model_name=*"))
    first = sorted(glob.glob(out + "/raw/" + raw_models[0] + "/part-*.csv"))
    header = open(first[0]).readline().strip()
    assert header == "sell_id,price"


def test_early_stopping_hand_case(spark):
    # A plateau of 3 epochs after epoch 2, then a late improvement at epoch 7.
    vals = [10.0, 8.0, 9.0, 8.5, 8.0, 9.5, 7.0, 7.5]
    rows = [(1, "m", e + 1, v * 2, v) for e, v in enumerate(vals)] + [(1, "m", 9, 1.0, None)]
    df = spark.createDataFrame(rows, "run_id long, model_name string, epoch int, MAPE double, val_MAPE double")
    r = curve_summary(df, patience=3).first()
    assert (r.epochs, r.best_epoch, r.best_val_mape, r.train_mape_at_best, r.stop_epoch) == (9, 7, 7.0, 14.0, 5)
    assert curve_summary(df, patience=4).first().stop_epoch == 6
    r2 = curve_summary(df, patience=5).first()
    assert r2.stop_epoch is None


def test_latest_epoch_wins(spark):
    import datetime as dt
    t0 = dt.datetime(2021, 1, 1)
    rows = [(1, 1, t0, 5.0), (1, 1, t0 + dt.timedelta(hours=1), 4.0), (1, 1, t0, 5.0)]
    df = spark.createDataFrame(rows, "run_id long, epoch int, logged_at timestamp, val_MAPE double")
    assert [r.val_MAPE for r in latest_epochs(df).collect()] == [4.0]
