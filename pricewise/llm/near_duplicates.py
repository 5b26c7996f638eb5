"""Near duplicates by the Jaccard similarity of word n-grams, found with parity sketches.

Every n-gram of a text toggles one bit of a long sparse sketch.  Two sketches
differ in at most as many bits as the n-gram sets differ in members, and the
wanted similarity bounds that number.  A sketch is cut into more parts than the
bound allows to differ, so similar texts agree in whole parts: equal parts
within a band of set sizes give the candidates.  These are compared by short
dense sketches, in blocks of bounded size, and only texts that still look alike
are read again and compared exactly.  Of each group as many links are returned
as join its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.frames import free_name, likely_in, written
from pricewise.llm.text_batches import LOWER_CODES, SpanHasher, TextChunk, mix, text_chunks

BLOCK_TEXTS = 1000
_ORDER = np.uint64(0x9FB21C651E98DF25)


def ngram_sets(chunk: TextChunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each row, and the row offsets.

    A row with fewer words has its whole word sequence as one n-gram; a row
    without words has none.
    """
    starts, ends, offsets = chunk.words()
    hashes = SpanHasher(chunk.data, LOWER_CODES)(starts, ends)
    counts = np.diff(offsets)
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        grams[: len(grams) - k] = grams[: len(grams) - k] * _ORDER + hashes[k:]
    row = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(len(grams)) + words <= offsets[1:][row]
    for r in np.flatnonzero((counts > 0) & (counts < words)):
        value = np.uint64(counts[r])
        for h in hashes[offsets[r]: offsets[r + 1]]:
            value = mix(value[None] * _ORDER + h)[0]
        grams[offsets[r]], whole[offsets[r]] = value, True
    grams, row = mix(grams[whole]), row[whole]
    by_row = mix(grams + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(by_row)
    again = order[1:][by_row[order][1:] == by_row[order][:-1]]
    keep = np.ones(len(grams), bool)
    keep[again] = False
    return grams[keep], np.concatenate([[0], np.cumsum(np.bincount(row[keep], minlength=chunk.rows))])


def most_differing(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Members in which two sets of that size together can differ at the wanted similarity."""
    return (100 - percent) * sizes // (100 + percent)


def _part_keys(grams: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts of each row, and the row of each key.

    Sizes fall into bands; a row also joins the next band if a similar larger
    text may lie there.  Parts with no or one n-gram say little.  There are some
    more parts than needed, so a row can skip all its empty parts, or all with up
    to one n-gram, if they are no more than the spare ones: two similar texts
    then still have a fuller part in common, which neither skips.
    """
    counts = np.diff(offsets)
    ratio = max(1.5, 100 / percent)
    band = np.floor(np.log(np.maximum(counts, 1)) / np.log(ratio) + 1e-9).astype(np.int64)
    row_of = np.repeat(np.arange(len(counts)), counts)
    keys, rows = [], []
    for shift in (0, 1):
        own = band + shift
        limit = np.ceil(ratio ** (own + 1.0) + 1e-6).astype(np.int64)  # above every size in the band
        differing = most_differing(2 * limit, percent)
        near = (counts > 0) & (differing > 0)
        if shift:
            near &= 100 * (counts + 1) >= percent * np.floor(ratio ** own - 1e-6)
        spare = -(-(differing + 1) // 5)
        parts = np.where(near, differing + 1 + spare, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        inside = near[row_of]
        members, owner = grams[inside], row_of[inside]
        slot = first[owner] + ((members >> np.uint64(24)) % parts[owner].astype(np.uint64)).astype(np.int64)
        parity = np.zeros(first[-1], np.uint64)
        np.bitwise_xor.at(parity, slot, members)
        held = np.bincount(slot, minlength=first[-1])
        row = np.repeat(np.arange(len(counts)), parts)
        used = np.ones(len(row), bool)
        for most in (0, 1):
            weak = held <= most
            used &= ~(weak & (np.bincount(row[weak], minlength=len(counts)) <= spare)[row])
        place = (own[row] << 32) + np.arange(first[-1]) - first[row]
        keys.append(mix(parity + mix(place.astype(np.uint64)))[used])
        rows.append(row[used])
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return keys[order], rows[order]


def _dense_sketches(grams: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """For each row one parity bit for each residue of its hashes, with two to four bits for each n-gram."""
    counts = np.diff(offsets)
    words = np.maximum(4, 1 << np.ceil(np.log2(np.maximum(counts, 1) / 32)).clip(0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(words)])
    bits = grams % np.repeat(words * 64, counts).astype(np.uint64)
    sketch = np.zeros(first[-1], np.uint64)
    np.bitwise_xor.at(sketch, np.repeat(first[:-1], counts) + (bits // np.uint64(64)).astype(np.int64),
                      np.uint64(1) << (bits % np.uint64(64)))
    # Bit b of word w is residue 64 w + b, so the halves of a sketch fold onto each other.
    return [sketch[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]


def ngram_fingerprint(text: Column, words: int, percent: int | None = None) -> Column:
    """``size`` of the n-gram set, a 128-bit hash of it in ``low`` and ``high``, and parts of its sketch.

    With ``percent`` these are the ``keys`` of all parts, otherwise a dense ``sketch``.
    """
    @F.arrow_udf("struct<size:long,low:long,high:long,keys:array<long>,sketch:binary>")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts, sketches = [np.zeros((3, 0), np.int64)], []
            keys, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for chunk in text_chunks(column):
                grams, offsets = ngram_sets(chunk, words)
                row = np.repeat(np.arange(chunk.rows), np.diff(offsets))
                hashes = np.zeros((2, chunk.rows), np.uint64)
                np.bitwise_xor.at(hashes[0], row, grams)
                np.add.at(hashes[1], row, mix(grams))
                parts.append(np.stack([np.diff(offsets), *hashes.view(np.int64)]))
                if percent is None:
                    counts.append(np.zeros(chunk.rows, np.int64))
                    sketches += _dense_sketches(grams, offsets)
                else:
                    sketches += [None] * chunk.rows
                    found, owner = _part_keys(grams, offsets, percent)
                    keys.append(found.view(np.int64))
                    counts.append(np.bincount(owner, minlength=chunk.rows))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                             pa.array(np.concatenate(keys)))
            yield pa.StructArray.from_arrays(
                [*map(pa.array, np.concatenate(parts, axis=1)), lists, pa.array(sketches, pa.binary())],
                ["size", "low", "high", "keys", "sketch"])

    return fingerprint.asNondeterministic()(text)  # keeps the optimizer from computing it twice


def _alike(sizes: np.ndarray, sketches: np.ndarray, percent: int, joined, is_link=None) -> np.ndarray:
    """Group numbers of sets whose sketches leave a wanted similarity possible and that pass ``is_link``.

    Sets are sorted by size.  ``joined(i, others)`` tells which pairs to look
    at; pairs already in one group are passed over.
    """
    group = np.arange(len(sizes))
    for i in range(len(sizes)):
        others = np.arange(i + 1, np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        others = others[(group[others] != group[i]) & joined(i, others)]
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
        for j in others[distance <= most_differing(sizes[others] + sizes[i], percent)]:
            if group[i] != group[j] and (is_link is None or is_link(i, j)):
                group[group == group[j]] = group[i]
    return group


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, the longer ones folded to the length of the shortest."""
    width = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width), axis=0) for x in sketches])


def _sketch_groups(percent: int):
    """Narrows a block, or two blocks against each other, to groups of texts with similar sketches."""
    def groups(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        nodes, side = np.asarray(table["node"]), np.asarray(table["block"]) == key[1].as_py()
        apart = key[1] != key[2]
        group = _alike(np.asarray(table["size"]), _folded(table["sketch"].to_pylist()), percent,
                       lambda i, others: (side[others] != side[i]) | (not apart))
        keep = np.bincount(group)[group] > 1
        nodes, group = nodes[keep], group[keep]
        # Groups with the same members get the same name, whichever block they come from.
        names = np.zeros(len(table), np.uint64)
        np.add.at(names, group, mix(nodes.astype(np.uint64) + np.uint64(1)))
        return pa.table({"name": pa.array(names[group].view(np.int64)), "node": pa.array(nodes, pa.int64())})

    return groups


def _group_links(words: int, percent: int):
    """Compares the n-gram sets of one group exactly."""
    def links(table: pa.Table) -> pa.Table:
        sets = []
        for chunk in text_chunks(table["text"].combine_chunks()):
            grams, offsets = ngram_sets(chunk, words)
            sets += [np.sort(x) for x in np.split(grams, offsets[1:-1])]
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        ids, sets = np.asarray(table["node"])[order], [sets[i] for i in order]
        sizes = np.array([len(x) for x in sets])

        def is_link(i: int, j: int) -> bool:
            found = np.minimum(np.searchsorted(sets[j], sets[i]), sizes[j] - 1)
            shared = int((sets[j][found] == sets[i]).sum())
            return 100 * shared >= percent * (sizes[i] + sizes[j] - shared)

        offsets = np.concatenate([[0], np.cumsum(sizes)])
        sketches = _folded(_dense_sketches(np.concatenate(sets), offsets))
        group = _alike(sizes, sketches, percent, lambda i, others: True, is_link)
        first: dict[int, int] = {}
        pairs = [(first.setdefault(g, i), i) for g, i in zip(group.tolist(), ids.tolist(), strict=True)]
        return pa.table({"a": pa.array([a for a, b in pairs if a != b], pa.int64()),
                         "b": pa.array([b for a, b in pairs if a != b], pa.int64())})

    return links


def near_duplicate_links(documents: DataFrame, prints: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Links ``a, b`` between ids that join all different n-gram sets of the wanted similarity.

    ``documents`` has an integer ``doc_id`` and ``text``, ``prints`` the
    ``doc_id``, ``size`` and dense ``sketch`` of each.  Texts with equal sets
    stand under their smallest id.  The links form the same components as all
    similar pairs would, but are not all of those pairs.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    sets = texts.select("doc_id", ngram_fingerprint(F.col("text"), words, percent).alias("print"))
    one_each = (sets.where("size(print.keys) > 0").groupBy("print.size", "print.low", "print.high")
                .agg(F.min("doc_id").alias("node"), F.first("print.keys").alias("keys")))
    parts = one_each.select("node", F.explode("keys").alias("key"))
    grouped = parts.withColumn("hub", F.min("node").over(Window.partitionBy("key"))).where("hub < node")
    members = written(grouped.select("hub", "node").distinct(), "near_duplicates")
    members = members.union(members.select("hub", F.col("hub").alias("node")).distinct())

    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = (members.join(blocks, "hub")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .join(prints.where("size > 0").select(F.col("doc_id").alias("node"), "size", "sketch"), "node")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    compared = placed.select("hub", "node", "size", "sketch", "block", F.least("block", "other").alias("one"),
                             F.greatest("block", "other").alias("two"))
    groups = written(compared.groupBy("hub", "one", "two").applyInArrow(_sketch_groups(percent), "name long, node long")
                     .distinct(), "near_duplicates")
    # Most texts have no partner by now; they are left out before the join shuffles them.
    wanted = texts.where(likely_in(F.col("doc_id"), groups.select("node")))
    rows = groups.join(wanted.withColumnRenamed("doc_id", "node"), "node")
    return rows.groupBy("name").applyInArrow(_group_links(words, percent), "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles`` and ``component_id`` for each document.

    Texts are linked if their sets of lower-cased word n-grams have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    ``doc_id`` that links reach, ``n_shingles`` the size of the set, and ``row``
    the hash of id and text.  A text that is null or has no word is linked with
    nothing.  Texts that share an id count as linked; a row without an id gets
    the component of equal sets, or null.
    """
    prints = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                              ngram_fingerprint(F.col("text"), words).alias("print"))
    prints = written(prints.select("doc_id", "row", "print.size", "print.low", "print.high", "print.sketch"),
                     "near_duplicates")
    equal = prints.where("size > 0").groupBy("size", "low", "high").agg(F.min("doc_id").alias("node"))
    reached = connected_components(near_duplicate_links(documents, prints, words, percent))
    classes = equal.join(reached, "node", "left").select(
        "size", "low", "high", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return prints.join(classes, ["size", "low", "high"], "left").select(
        "doc_id", "row", F.col("size").alias("n_shingles"), component.alias("component_id"))


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row, that of the smallest id, for each group of near duplicates.

    Of repeated rows one stays.  Rows without an id stay unless an equal set has
    an id or another such row has the same text.
    """
    mark = free_name(documents, "row")
    groups = near_duplicate_groups(documents, words, percent)
    kept = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("row").alias(mark))
    return (documents.withColumn(mark, F.xxhash64("doc_id", "text")).join(kept, mark, "left_semi")
            .dropDuplicates([mark]).select(*documents.columns))
