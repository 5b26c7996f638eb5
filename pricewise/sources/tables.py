"""Reading the listing tables and their companions.

Every reader takes the folder that holds the tables as an argument and reads
``<folder>/<name>.parquet``.  Listing tables are read with a declared schema so
a changed upstream type fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 22 columns of a listing, in stored order.  The unlabelled side has the
# same columns without ``price``.
LISTING_SCHEMA = T.StructType([
    T.StructField("sell_id", T.LongType()),
    T.StructField("bodyType", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("engineDisplacement", T.StringType()),
    T.StructField("enginePower", T.StringType()),
    T.StructField("fuelType", T.StringType()),
    T.StructField("mileage", T.LongType()),
    T.StructField("modelDate", T.IntegerType()),
    T.StructField("model_info", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("numberOfDoors", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("productionDate", T.IntegerType()),
    T.StructField("vehicleConfiguration", T.StringType()),
    T.StructField("vehicleTransmission", T.StringType()),
    T.StructField("owners", T.StringType()),
    T.StructField("ownership", T.StringType()),
    T.StructField("title_doc", T.StringType()),
    T.StructField("drive", T.StringType()),
    T.StructField("wheel", T.StringType()),
])

UNLABELLED_SCHEMA = T.StructType([f for f in LISTING_SCHEMA.fields if f.name != "price"])

LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

# Numeric listing columns used by profiling (the id is not a measurement).
NUMERIC_COLUMNS = ["mileage", "modelDate", "numberOfDoors", "price", "productionDate"]

# Category columns: string columns other than the free-text description.
CATEGORY_COLUMNS = [f.name for f in LISTING_SCHEMA.fields
                    if isinstance(f.dataType, T.StringType) and f.name != "description"]

SAMPLE_TRAIN = 1
SAMPLE_TEST = 0

TRAIN_TABLE = "train_listings"
TEST_TABLE = "test_listings"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the columns are read with those types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled listings, as stored (repeats included)."""
    return read_table(spark, base_dir, TRAIN_TABLE, LISTING_SCHEMA)


def read_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled listings, as stored (repeats included)."""
    return read_table(spark, base_dir, TEST_TABLE, UNLABELLED_SCHEMA)


def with_sample(df: DataFrame, sample: int) -> DataFrame:
    """Add the side tag and, on the unlabelled side, a null ``price``."""
    if "price" not in df.columns:
        df = df.withColumn("price", F.lit(None).cast("double"))
    return df.withColumn("sample", F.lit(sample).cast("int"))


def both_sides(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
               distinct: bool = True) -> DataFrame:
    """Labelled and unlabelled listings stacked by name, tagged ``sample`` 1/0.

    ``columns`` prunes the scan to the named listing columns (``sell_id`` and
    ``sample`` are always kept).  With ``distinct`` exact repeated rows are kept
    once per side.  Repeated rows of a listing are exact copies, so removing
    repeats after pruning gives the same rows as removing them before; pruning
    first keeps the long description out of the shuffle.
    """
    train = with_sample(read_train(spark, base_dir), SAMPLE_TRAIN)
    test = with_sample(read_test(spark, base_dir), SAMPLE_TEST)
    if columns is not None:
        keep = ["sell_id", "sample"] + [c for c in columns if c not in ("sell_id", "sample")]
        train = train.select(*keep)
        test = test.select(*keep)
    both = train.unionByName(test)
    return both.distinct() if distinct else both


def listings_by_key(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """One row per (sell_id, sample), hash-partitioned on that key.

    Rows that share a listing id on one side are exact copies, so keeping one
    row per key is the same as removing exact repeats.  Deduplicating on the
    key leaves the frame partitioned by it, so a later per-listing regrouping
    (after exploding a description into words) needs no second shuffle.
    """
    return both_sides(spark, base_dir, columns, distinct=False) \
        .dropDuplicates(["sell_id", "sample"])


def distinct_train(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Distinct labelled rows with a non-null price, pruned to ``columns``."""
    cols = list(dict.fromkeys(["sell_id"] + columns + ["price"]))
    return (read_train(spark, base_dir).select(*cols)
            .where(F.col("price").isNotNull()).distinct())


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ("description",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def stored_order() -> Column:
    """Place of a row in the files of a table just read; files count in the order of their names."""
    return F.struct("_metadata.file_path", "_metadata.row_index")
