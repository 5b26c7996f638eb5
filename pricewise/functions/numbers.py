"""Numeric expressions: rounding, model-input transforms, the holdout hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.util import as_col


def floor_to_step(x, step: int = 1000) -> Column:
    """Largest multiple of ``step`` not above ``x`` (as a double)."""
    x = as_col(x)
    return (F.floor(x / F.lit(step)) * F.lit(step)).cast("double")


def round_to_step(x, digits: int = -4) -> Column:
    """Round to ``10 ** -digits`` with halves to even (25000 -> 20000, 35000 -> 40000)."""
    return F.bround(as_col(x), digits).cast("double")


def sqrt_year(x) -> Column:
    return F.sqrt(as_col(x).cast("double"))


def log1p_value(x) -> Column:
    """ln(1 + x); NULL where 1 + x is not positive (Spark's log of 0 is NULL too)."""
    x = as_col(x).cast("double")
    return F.when(x > -1, F.log1p(x))


def log_age(year, ref_year: int = 2020) -> Column:
    """ln(ref_year - year), NULL from ``ref_year`` on."""
    year = as_col(year)
    return F.when(year < ref_year, F.log((F.lit(ref_year) - year).cast("double")))


def hash_bucket(key, seed: int = 42, buckets: int = 10000) -> Column:
    """Seeded bucket of a key: the first 8 hex digits of md5('<seed>:<key>') mod ``buckets``.

    The bucket of a key depends on nothing but the key and the seed, so a
    split built on it is the same under any partitioning, retry or order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)


def in_holdout(key, seed: int = 42, fraction: float = 0.13, buckets: int = 10000) -> Column:
    """True for keys whose seeded bucket falls in the first ``fraction`` of buckets."""
    return hash_bucket(key, seed, buckets) < F.lit(int(round(fraction * buckets)))
