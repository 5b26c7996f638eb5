"""Streaming listing ingest: arriving Parquet files into the typed listing table.

Two streaming queries share one definition of the incoming rows:

* valid rows are de-duplicated on (sell_id, sample) with streaming state and
  appended to the listing table by the exactly-once file sink;
* invalid rows are appended, with their reason, to a quarantine table.

Progress lives in each query's checkpoint folder, so a stopped ingest
restarts where it left off: files already committed are not read again and
listings already appended are not appended twice.  Rows of one listing id on
one side are exact copies, so the de-duplication state holds only the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.plans.listings import OUTPUT_COLUMNS, invalid_reason
from pricewise.sources.tables import (LISTING_SCHEMA, SAMPLE_TEST, SAMPLE_TRAIN,
                                      UNLABELLED_SCHEMA, with_sample)


def arriving_listings(spark: SparkSession, train_dir: str, test_dir: str,
                      train_glob: str = "*.parquet", test_glob: str = "*.parquet",
                      files_per_batch: int | None = None) -> DataFrame:
    """Both sides as one stream of tagged rows, read with the declared schema.

    What a glob matches may be a file or a folder of part files.
    """

    def side(path, glob, schema, sample):
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return with_sample(reader.parquet(f"{path}/{glob}"), sample)

    train = side(train_dir, train_glob, LISTING_SCHEMA, SAMPLE_TRAIN)
    test = side(test_dir, test_glob, UNLABELLED_SCHEMA, SAMPLE_TEST)
    rows = train.unionByName(test).select(*OUTPUT_COLUMNS)
    return rows.withColumn("reason", invalid_reason(rows))


def start_ingest(spark: SparkSession, train_dir: str, test_dir: str, table_dir: str,
                 quarantine_dir: str, checkpoint_dir: str, train_glob: str = "*.parquet",
                 test_glob: str = "*.parquet", files_per_batch: int | None = None,
                 available_now: bool = True):
    """Start the two ingest queries; returns them (call ``awaitTermination``)."""
    rows = arriving_listings(spark, train_dir, test_dir, train_glob, test_glob, files_per_batch)
    valid = rows.where(F.col("reason").isNull()).drop("reason") \
        .dropDuplicates(["sell_id", "sample"])
    invalid = rows.where(F.col("reason").isNotNull())
    queries = []
    for name, frame, out in (("listings", valid, table_dir), ("quarantine", invalid, quarantine_dir)):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("path", out).option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def run_ingest(spark: SparkSession, train_dir: str, test_dir: str, table_dir: str,
               quarantine_dir: str, checkpoint_dir: str, **options) -> DataFrame:
    """Ingest everything available now, wait, and return the listing table."""
    for q in start_ingest(spark, train_dir, test_dir, table_dir, quarantine_dir,
                          checkpoint_dir, **options):
        q.awaitTermination()
    return spark.read.parquet(table_dir)
