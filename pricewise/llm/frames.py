"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import run_dir


FILTER_BITS = 1 << 25  # 4 MB, whatever the number of keys
BATCH_BYTES = "4m"


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of a few MB, so several workers fit beside an executor's heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder; sets the session's batch size as in ``small_batches``."""
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name_`` with as many underscores as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then read files that every executor sees instead of computing
    ``df`` again, also after an executor is lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``: a fixed random fold for each document."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def likely_in(column: Column, keys: DataFrame) -> Column:
    """True for every long value that the one column of ``keys`` has, and for few others.

    A filter of fixed size goes to all tasks, so rows without a partner can be
    left out before a join shuffles them.  Far more keys than a tenth of
    ``FILTER_BITS`` let most rows pass; the join after it decides.
    """
    place = F.pmod(F.xxhash64(keys.columns[0]), F.lit(FILTER_BITS))
    words = (keys.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64({keys.columns[0]}), {FILTER_BITS}) & 63 as int))")).alias("bits"))
             .toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[np.asarray(words["word"], dtype=np.int64)] = np.asarray(words["bits"], dtype=np.int64)
    sent = keys.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def known(places: pa.Array) -> pa.Array:
        at = np.asarray(places)
        return pa.array((sent.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return known.asNondeterministic()(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))
