"""Near-duplicate embeddings by cosine similarity, found with 8-bit tile products.

Vectors are scaled to length one and rounded to 8-bit codes; the length of what
rounding took away is kept for each vector.  It bounds how far the product of
two codes can lie from the true cosine.  Tiles of codes are multiplied first:
most pairs are then surely too far apart and some surely alike.  Only vectors
with a pair in between are sent again in full, and only those pairs are computed
in double precision.  Tiles return counts and the links that join their groups,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.frames import small_batches, written

TILE_ROWS = 2000
# Products of 8-bit codes are whole numbers; sums over so many stay exact in 32-bit floats.
EXACT_TERMS = 1024
PAIRS_AT_ONCE = 1 << 16
ROUNDING = 1e-9  # far above the error of double precision, far below that of the codes


def _units(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of length one, for each length of list; unusable vectors are left out."""
    offsets = np.asarray(lists.offsets)
    values = np.asarray(lists.values.cast(pa.float64()).to_numpy(zero_copy_only=False))
    sizes = np.where(np.asarray(lists.is_valid()), np.diff(offsets), 0)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        vectors = values[offsets[rows][:, None] + np.arange(size)]
        largest = np.abs(vectors).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)  # a null component reads as not a number
        vectors = vectors[usable] / largest[usable, None]
        yield rows[usable], vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def quantised(vector: Column) -> Column:
    """8-bit ``codes`` of the vector scaled to length one, their ``step``, and the length of the rounding ``error``.

    Null for a vector that is null, empty or zero, or has null or non-finite components.
    """
    @F.arrow_udf("struct<codes:binary,step:double,error:double>")
    def quantise(lists: pa.Array) -> pa.Array:
        out: list[dict | None] = [None] * len(lists)
        for rows, units in _units(lists):
            step = np.abs(units).max(axis=1) / 127
            codes = np.rint(units / step[:, None]).astype(np.int8)
            error = np.linalg.norm(units - codes * step[:, None], axis=1)
            for row, *parts in zip(rows.tolist(), codes, step.tolist(), error.tolist(), strict=True):
                out[row] = {"codes": parts[0].tobytes(), "step": parts[1], "error": parts[2]}
        return pa.array(out, pa.struct([("codes", pa.binary()), ("step", pa.float64()), ("error", pa.float64())]))

    return quantise.asNondeterministic()(vector)  # keeps the optimizer from computing it twice


def _code_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], EXACT_TERMS):
        total += a[:, k:k + EXACT_TERMS].astype(np.float32) @ b[:, k:k + EXACT_TERMS].astype(np.float32).T
    return total


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column the first row that links reach; the number of rows for a column without links."""
    nearest = np.arange(len(linked))
    while True:
        across = np.where(linked, nearest[:, None], len(linked)).min(axis=0)
        reached = np.minimum(nearest, np.where(linked, across, len(linked)).min(axis=1))
        if (reached == nearest).all():
            return nearest, across
        nearest = reached


def _tile_links(min_cosine: float, in_full: bool):
    """Links between the vectors of two blocks, or inside one: those the codes prove, or the rest with ``in_full``."""
    def links(key: tuple, table: pa.Table) -> pa.Table:
        block = np.asarray(table["block"])
        rows, columns = (np.flatnonzero(block == b.as_py()) for b in key[2:])
        if not len(rows) or not len(columns):
            table, rows, columns = table.slice(0, 0), rows[:0], columns[:0]
        keys, copies, step, error = (np.asarray(table[c]) for c in ("key", "copies", "step", "error"))
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.int8).reshape(len(table), -1 if len(table) else 1)
        cosine = _code_products(codes[rows], codes[columns]) * step[rows, None] * step[columns]
        margin = error[rows, None] + error[columns] + error[rows, None] * error[columns] + ROUNDING
        linked, unsure = cosine - margin >= min_cosine, cosine + margin >= min_cosine
        unsure &= ~linked
        if key[2] == key[3]:
            np.fill_diagonal(linked, False)
            np.fill_diagonal(unsure, False)
        if in_full:
            linked[:] = False
            units = np.zeros(codes.shape)
            for own, vectors in _units(table["vector"].combine_chunks()):
                units[own] = vectors
            pairs = np.argwhere(unsure)
            for k in range(0, len(pairs), PAIRS_AT_ONCE):
                i, j = pairs[k:k + PAIRS_AT_ONCE].T
                linked[i, j] = np.einsum("ij,ij->i", units[rows[i]], units[columns[j]]) >= min_cosine
            unsure[:] = False
        found, joined = [(keys[rows], linked @ copies[columns], unsure.any(axis=1))], linked
        if key[2] != key[3]:
            found.append((keys[columns], copies[rows] @ linked, unsure.any(axis=0)))
        else:
            joined = linked | np.eye(len(rows), dtype=bool)  # ties each row to the column of the same vector
        names = np.append(keys[rows], 0)
        first = [names[x] for x in _groups(joined)] if len(rows) else [names[:0]]
        own, count, is_open = map(np.concatenate, zip(*found, strict=True))
        first = np.concatenate(first[:len(found)])
        keep = (count > 0) | is_open
        return pa.table({
            **{name: pa.array([part.as_py()] * int(keep.sum()), part.type)
               for name, part in zip(("label", "dims", "one", "two"), key, strict=True)},
            "block": np.concatenate([block[rows], block[columns]][:len(found)])[keep], "key": own[keep],
            "links": count[keep], "first": pa.array(first[keep], mask=count[keep] == 0), "open": is_open[keep]})

    return links


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id, embedding, label``.

    Vectors of one label and one length are linked if their cosine is at least
    ``min_cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept``
    marks the row that has it.  Rows without a label, and vectors that are null,
    empty or zero or hold null or non-finite components, are linked with
    nothing.  Repeated rows are vectors of their own.  A row without an id can
    link others; alone, its component is null and it is not kept.  Other columns
    are ignored.
    """
    small_batches(vectors.sparkSession)
    # The size tells a vector with null components, which the hash passes over, from a shorter one.
    keyed = vectors.select("vec_id", "label", "embedding", F.xxhash64("label", F.size("embedding"), "embedding").alias("key"))
    # Copies of one vector, however many, are one row from here on.
    distinct = written(
        keyed.where("label is not null").withColumn("code", quantised(F.col("embedding"))).where("code is not null")
        .groupBy("key").agg(F.first("label").alias("label"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id"),
                            F.first("code").alias("code"), F.first("embedding").alias("vector"))
        .select("key", "label", "copies", "least_id", "code.*", "vector", F.octet_length("code.codes").alias("dims")),
        "vector_duplicates")

    blocks = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("blocks"))
    tiles = (distinct.drop("vector", "least_id").join(blocks, ["label", "dims"])
             .withColumn("block", F.pmod("key", "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}))
    tile = ["label", "dims", "one", "two"]
    label_type = distinct.schema["label"].dataType.simpleString()
    found = f"label {label_type}, dims int, one int, two int, block int, key long, links long, first long, open boolean"
    proven = written(tiles.groupBy(*tile).applyInArrow(_tile_links(min_cosine, False), found), "vector_duplicates")
    unsure = proven.where("open").select(*tile, "block", "key").join(
        distinct.select("key", "copies", "codes", "step", "error", "vector"), "key")
    links = proven.union(written(unsure.groupBy(*tile).applyInArrow(_tile_links(min_cosine, True), found), "vector_duplicates"))

    reached = connected_components(links.where("first is not null").select(F.col("key").alias("a"), F.col("first").alias("b")))
    classes = (distinct.select("key", "copies", "least_id")
               .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
               .join(reached.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    smallest = classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = classes.join(smallest, "component").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    usable = F.when(F.col("label").isNotNull(), F.col("key"))
    return (keyed.select("vec_id", usable.alias("key")).join(classes, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
