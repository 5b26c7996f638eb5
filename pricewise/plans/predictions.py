"""Jobs over saved model predictions: blends, submission files and holdout errors.

Saved predictions hold one row per (listing, model, dataset); exact repeated
rows count once.  Blends and errors are grouped aggregates keyed by listing or
model, so no step gathers more than one listing's or one model's figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.numbers import round_to_step
from pricewise.operators.evaluation import ape, blend, error_summary
from pricewise.plans.baseline import fill_template
from pricewise.session import run_dir
from pricewise.sources.csv import read_csv, write_csv
from pricewise.sources.tables import read_table, read_train, stored_order

# The four models of the full blend; the three-network blend drops the trees.
BLEND_MODELS = ["gbm_mae", "dense_tabular", "text_tabular", "image_text_tabular"]
NETWORK_MODELS = ["dense_tabular", "text_tabular", "image_text_tabular"]
# Every model with saved predictions, the baseline included.
ALL_MODELS = ["naive_median", "gbm_mae", "dense_tabular", "text_tabular", "image_text_tabular"]


def saved(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """Saved predictions of one dataset ('holdout' or 'submission'), repeats once."""
    return (read_table(spark, tables_dir, "saved_predictions")
            .where(F.col("dataset") == dataset)
            .select("sell_id", "model_name", "price").distinct())


def _blend_submission(spark, tables_dir, models, rounded, out_dir, job):
    preds = saved(spark, tables_dir, "submission")
    values = blend(preds, models, rounded=rounded)
    out = fill_template(read_table(spark, tables_dir, "sample_submission"), values)
    path = out_dir or run_dir(spark, job)
    write_csv(out, path, order_by=["_template_order"])
    return read_csv(spark, path, "sell_id bigint, price double")


def blended_submission(spark: SparkSession, tables_dir: str, models: list[str] | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Unweighted mean of the listed models' test predictions per template listing.

    The price is NULL when any listed model lacks the listing or its value.
    Written as headed CSV in template order and returned as read back.
    """
    return _blend_submission(spark, tables_dir, models or BLEND_MODELS, False, out_dir,
                             "blended_submission")


def blended_rounded_submission(spark: SparkSession, tables_dir: str,
                               models: list[str] | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """The blend of predictions each rounded to the nearest 10,000 (halves to even);
    the mean itself is not rounded again."""
    return _blend_submission(spark, tables_dir, models or BLEND_MODELS, True, out_dir,
                             "blended_rounded_submission")


def _blend_sql(models, rounded):
    v = "round_even(price, -4)" if rounded else "price"
    names = ", ".join(f"'{m}'" for m in models)
    return f"""
WITH p AS (SELECT DISTINCT sell_id, model_name, price FROM saved_predictions
           WHERE dataset = 'submission' AND model_name IN ({names})),
b AS (SELECT sell_id, CASE WHEN count(price) = {len(models)} THEN avg({v}) END AS price
      FROM p GROUP BY sell_id)
SELECT s.sell_id, b.price FROM sample_submission s LEFT JOIN b ON s.sell_id = b.sell_id
"""


BLENDED_SUBMISSION_SQL = _blend_sql(BLEND_MODELS, False)
BLENDED_ROUNDED_SUBMISSION_SQL = _blend_sql(BLEND_MODELS, True)


def submission_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every model's test predictions on the template, raw and rounded.

    Writes one headed CSV folder per model and variant (``raw/model_name=<m>``
    and ``rounded/model_name=<m>``) in template order.  The model list is a
    scalar subquery array, exploded per template row, so no join pairs the
    template with the models.
    """
    preds = saved(spark, tables_dir, "submission")
    models = preds.agg(F.array_sort(F.collect_set("model_name"))).scalar()
    template = read_table(spark, tables_dir, "sample_submission").select("sell_id") \
        .withColumn("_template_order", stored_order())
    grid = template.select("sell_id", "_template_order", F.explode(models).alias("model_name"))
    out = grid.join(preds, ["sell_id", "model_name"], "left") \
        .withColumn("price_rounded", round_to_step(F.col("price")))
    path = out_dir or run_dir(spark, "submission_files")
    ordered = out.orderBy("model_name", "_template_order")
    for variant, col in (("raw", "price"), ("rounded", "price_rounded")):
        (ordered.select("model_name", "sell_id", F.col(col).alias("price"))
         .write.options(header="true").partitionBy("model_name").csv(f"{path}/{variant}"))
    raw = read_csv(spark, f"{path}/raw", "sell_id bigint, price double, model_name string")
    rounded = read_csv(spark, f"{path}/rounded",
                       "sell_id bigint, price_rounded double, model_name string")
    # Each (template id, model) pair has one row in each file.
    return raw.join(rounded, ["sell_id", "model_name"]).select(
        "sell_id", "model_name", "price", "price_rounded")


SUBMISSION_FILES_SQL = """
WITH p AS (SELECT DISTINCT sell_id, model_name, price FROM saved_predictions WHERE dataset = 'submission'),
m AS (SELECT DISTINCT model_name FROM p)
SELECT s.sell_id, m.model_name, p.price, round_even(p.price, -4) AS price_rounded
FROM sample_submission s CROSS JOIN m
LEFT JOIN p ON p.sell_id = s.sell_id AND p.model_name = m.model_name
"""


def _holdout_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    actual = read_train(spark, tables_dir).select("sell_id", F.col("price").alias("actual")) \
        .where(F.col("actual").isNotNull()).distinct()
    return saved(spark, tables_dir, "holdout").join(actual, "sell_id")


def holdout_model_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: MAPE, RMSE and MAE of its holdout predictions against actual prices."""
    pairs = _holdout_pairs(spark, tables_dir)
    return error_summary(pairs, "price", "actual", ["model_name"]).select(
        "model_name", "rows", "skipped", "mape", "rmse", "mae")


_HOLDOUT_PAIRS_CTE = """
p AS (SELECT DISTINCT sell_id, model_name, price FROM saved_predictions WHERE dataset = 'holdout'),
a AS (SELECT DISTINCT sell_id, price AS actual FROM train_listings WHERE price IS NOT NULL),
j AS (SELECT p.*, a.actual FROM p JOIN a ON p.sell_id = a.sell_id)
"""

HOLDOUT_MODEL_ERRORS_SQL = "WITH " + _HOLDOUT_PAIRS_CTE + """
SELECT model_name,
  count(*) FILTER (WHERE price IS NOT NULL) AS rows,
  count(*) FILTER (WHERE price IS NULL OR actual = 0) AS skipped,
  avg(abs((price - actual) / actual)) FILTER (WHERE price IS NOT NULL AND actual <> 0) AS mape,
  sqrt(avg((price - actual) * (price - actual)) FILTER (WHERE price IS NOT NULL)) AS rmse,
  avg(abs(price - actual)) FILTER (WHERE price IS NOT NULL) AS mae
FROM j GROUP BY model_name
"""


def rounding_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: holdout MAPE of raw and of rounded predictions, and the gain."""
    pairs = _holdout_pairs(spark, tables_dir).where(
        F.col("price").isNotNull() & (F.col("actual") != 0))
    out = pairs.groupBy("model_name").agg(
        F.avg(ape(F.col("price"), F.col("actual"))).alias("mape_raw"),
        F.avg(ape(round_to_step(F.col("price")), F.col("actual"))).alias("mape_rounded"))
    return out.withColumn("gain", F.col("mape_raw") - F.col("mape_rounded"))


ROUNDING_GAIN_SQL = "WITH " + _HOLDOUT_PAIRS_CTE + """
SELECT model_name, mape_raw, mape_rounded, mape_raw - mape_rounded AS gain FROM (
  SELECT model_name, avg(abs((price - actual) / actual)) AS mape_raw,
         avg(abs((round_even(price, -4) - actual) / actual)) AS mape_rounded
  FROM j WHERE price IS NOT NULL AND actual <> 0 GROUP BY model_name)
"""


def holdout_model_comparison(spark: SparkSession, tables_dir: str,
                             models: list[str] | None = None) -> DataFrame:
    """Holdout MAPE of every model and of the four- and three-model blends,
    on the listings that every model priced and whose price is non-zero."""
    models = models or ALL_MODELS
    pairs = _holdout_pairs(spark, tables_dir).where(F.col("model_name").isin(models))
    wide = pairs.groupBy("sell_id").agg(
        F.first("actual").alias("actual"),
        F.count("price").alias("_models"),
        *[F.max(F.when(F.col("model_name") == m, F.col("price"))).alias(m) for m in models])
    common = wide.where((F.col("_models") == len(models)) & (F.col("actual") != 0))
    blend4 = sum(F.col(m) for m in BLEND_MODELS) / len(BLEND_MODELS)
    blend3 = sum(F.col(m) for m in NETWORK_MODELS) / len(NETWORK_MODELS)
    entries = [(m, F.col(m)) for m in models] + [("blend4", blend4), ("blend3", blend3)]
    row = common.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.avg(ape(c, F.col("actual"))).alias(n) for n, c in entries])
    return row.unpivot(["rows"], [n for n, _ in entries], "entry", "mape") \
        .select("entry", "rows", "mape")


HOLDOUT_MODEL_COMPARISON_SQL = "WITH " + _HOLDOUT_PAIRS_CTE + """,
w AS (SELECT sell_id, any_value(actual) AS actual, count(price) AS n,
        max(price) FILTER (WHERE model_name = 'naive_median') AS naive_median,
        max(price) FILTER (WHERE model_name = 'gbm_mae') AS gbm_mae,
        max(price) FILTER (WHERE model_name = 'dense_tabular') AS dense_tabular,
        max(price) FILTER (WHERE model_name = 'text_tabular') AS text_tabular,
        max(price) FILTER (WHERE model_name = 'image_text_tabular') AS image_text_tabular
      FROM j WHERE model_name IN ('naive_median', 'gbm_mae', 'dense_tabular', 'text_tabular',
                                  'image_text_tabular') GROUP BY sell_id),
c AS (SELECT * FROM w WHERE n = 5 AND actual <> 0),
e AS (SELECT 'naive_median' AS entry, naive_median AS p, actual FROM c
      UNION ALL SELECT 'gbm_mae', gbm_mae, actual FROM c
      UNION ALL SELECT 'dense_tabular', dense_tabular, actual FROM c
      UNION ALL SELECT 'text_tabular', text_tabular, actual FROM c
      UNION ALL SELECT 'image_text_tabular', image_text_tabular, actual FROM c
      UNION ALL SELECT 'blend4', (gbm_mae + dense_tabular + text_tabular + image_text_tabular) / 4, actual FROM c
      UNION ALL SELECT 'blend3', (dense_tabular + text_tabular + image_text_tabular) / 3, actual FROM c)
SELECT entry, (SELECT count(*) FROM c) AS rows, avg(abs((p - actual) / actual)) AS mape
FROM e GROUP BY entry
"""
