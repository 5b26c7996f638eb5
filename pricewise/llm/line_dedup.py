"""Removal of lines that many documents share.

Line hashes are range-partitioned and sorted by hash, document and position,
so each task streams over runs of equal lines and keeps only a few rows in
memory.  A line that half of all documents share spreads over many partitions:
runs at a partition's border that are not decided by their own rows are few,
and are settled together afterwards.  The result is a compressed bitmap of the
lines to keep for each document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.frames import free_name, likely_in, written
from pricewise.llm.text_batches import LOWER_CODES, SpanHasher, text_chunks

_FREQUENT, _OPEN, _MARK = 1, 2, 3


def line_keys(text: Column, least_words: int = 1) -> Column:
    """A hash for each line without outer white space and with A-Z lower-cased; null for one of fewer words."""
    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            values, skipped, counts = [np.zeros(0, np.int64)], [np.zeros(0, bool)], [np.zeros(1, np.int64)]
            for chunk in text_chunks(column):
                starts, ends, _ = chunk.words()
                line_starts, line_ends, offsets = chunk.lines()
                first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
                full = last - first >= least_words
                hashes = np.zeros(len(full), np.uint64)
                hashes[full] = SpanHasher(chunk.data, LOWER_CODES)(starts[first[full]], ends[last[full] - 1])
                values.append(hashes.view(np.int64))
                skipped.append(~full)
                counts.append(np.diff(offsets))
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                           pa.array(np.concatenate(values), mask=np.concatenate(skipped)))

    return keys.asNondeterministic()(text)  # keeps the optimizer from computing it twice


def _frequent_lines(min_documents: int):
    """Streams sorted ``key, row, doc_id, line`` rows; returns those of frequent keys, and open ones at the borders."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(rows: pa.Table, state: int) -> Iterator[pa.RecordBatch]:
            yield from rows.append_column("state", pa.array(np.full(len(rows), state, np.int32))).to_batches()

        held, frequent, at_start = None, None, True
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            if not len(rows):
                continue
            key, row = np.asarray(rows["key"]), np.asarray(rows["row"])
            new_key = np.concatenate([[True], key[1:] != key[:-1]])
            new_row = new_key | np.concatenate([[True], row[1:] != row[:-1]])
            begins = np.flatnonzero(new_key)
            enough = np.add.reduceat(new_row.astype(np.int64), begins) >= min_documents
            enough[0] |= frequent is not None and key[0] == frequent
            run = np.cumsum(new_key) - 1
            yield from marked(rows.filter(pa.array(enough[run])), _FREQUENT)
            if at_start and enough[0]:
                yield from marked(rows.slice(0, 1), _MARK)
            if at_start and not enough[0] and len(begins) > 1:
                yield from marked(rows.slice(0, begins[1]), _OPEN)
            at_start &= len(begins) == 1 and not enough[0]
            held, frequent = (None, key[-1]) if enough[-1] else (rows.slice(begins[-1]), None)
            last = rows.slice(len(rows) - 1)
        if held is not None:
            yield from marked(held, _OPEN)
        elif frequent is not None:
            yield from marked(last, _MARK)

    return stream


def row_key(documents: DataFrame) -> Column:
    """Names a document by its id and text, so that repeated ids with other texts stay apart."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def line_keep_bitmaps(documents: DataFrame, min_documents: int = 10, keep_first: bool = False,
                      least_words: int = 1) -> DataFrame:
    """``row`` and ``keep``, a compressed bitmap of its lines, for each document that loses lines.

    A line found in at least ``min_documents`` documents is dropped wherever it
    stands; with ``keep_first`` its first occurrence by ``doc_id`` and position
    stays.  Lines compare without outer white space and with A-Z lower-cased;
    blank lines and those under ``least_words`` words are always kept.  Repeated rows with one id and text are one
    document.  ``row_key`` gives the ``row`` of a document.
    """
    lines = written(
        documents.select(row_key(documents).alias("row"), "doc_id", line_keys(F.col("text"), least_words).alias("keys"))
        .select("row", "doc_id", F.posexplode("keys").alias("line", "key")).where("key is not null")
        .select("key", "doc_id", "row", "line"), "line_dedup")
    ordered = ["key", "doc_id", "row", "line"]
    found = written(lines.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
                    .mapInArrow(_frequent_lines(min_documents), lines.select(*ordered, F.lit(0).alias("state")).schema),
                    "line_dedup")
    border = found.where(F.col("state") != _FREQUENT).groupBy("key").agg(
        F.max("state").alias("state"), F.count_distinct("row").alias("documents"))
    settled = border.where((F.col("state") == _MARK) | (F.col("documents") >= min_documents)).select("key")
    dropped = (found.where(F.col("state") == _FREQUENT).drop("state")
               .union(found.where(F.col("state") == _OPEN).drop("state").join(settled, "key", "left_semi")))
    if keep_first:
        first = dropped.groupBy("key").agg(F.min(F.struct("doc_id", "row", "line")).alias("first"))
        dropped = dropped.join(first.select("first.row", "first.line"), ["row", "line"], "left_anti")

    @F.arrow_udf("binary")
    def bitmap(lists: pa.Array) -> pa.Array:
        out = []
        for positions in lists:
            at = np.asarray(positions.values)
            keep = np.full(-(-(int(at.max()) + 1) // 8) * 8, True)
            keep[at] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    return dropped.groupBy("row").agg(F.collect_list("line").alias("lines")).select("row", bitmap("lines").alias("keep"))


def keep_lines(text: Column, keep: Column) -> Column:
    """``text`` without the lines that ``keep`` marks as dropped, ``n_lines`` before, and ``n_dropped``.

    A null bitmap keeps every line; a null text counts as one empty line.
    """
    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out, counts = [], []
        for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist(), strict=True):
            text = text or ""
            total = text.count("\n") + 1
            dropped = 0
            if bitmap is not None:
                keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
                lost = set(np.flatnonzero(keep == 0).tolist())
                dropped = len(lost)
                text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in lost])
            out.append(text)
            counts.append((total, dropped))
        totals = np.array(counts, np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(totals[:, 0]), pa.array(totals[:, 1])],
                                          ["text", "n_lines", "n_dropped"])

    return kept.asNondeterministic()(text, keep)  # keeps the optimizer from computing it twice


def without_common_lines(documents: DataFrame, min_documents: int = 10, keep_first: bool = False,
                         least_words: int = 1) -> DataFrame:
    """``documents`` with a column ``kept`` of ``text``, ``n_lines`` and ``n_dropped``.

    See ``line_keep_bitmaps`` for which lines go.  If the name is taken, the
    new column gets an underscore at the end; it is always the last.
    """
    mark = free_name(documents, "row")
    # Written first, so that no task needs one Python worker to pack bitmaps and another to apply them.
    bitmaps = (written(line_keep_bitmaps(documents, min_documents, keep_first, least_words), "line_dedup")
               .withColumnsRenamed({"row": mark, "keep": f"{mark}keep"}))
    marked = documents.withColumn(mark, row_key(documents))
    # Only texts that lose lines cross the network; the others stay where they are.
    loses = likely_in(F.col(mark), bitmaps.select(mark))
    # The hint keeps the cost in proportion to the input, where small bitmaps would be broadcast and larger ones not.
    changed = marked.where(loses).join(bitmaps.hint("merge"), mark, "left").select(*marked.columns, f"{mark}keep")
    joined = changed.union(marked.where(~loses).withColumn(f"{mark}keep", F.lit(None).cast("binary")))
    return joined.select(*documents.columns, keep_lines(F.col("text"), F.col(f"{mark}keep")).alias(free_name(documents, "kept")))
