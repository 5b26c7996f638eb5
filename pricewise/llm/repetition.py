"""Repetition rule for text quality: how much of a text is made of repeated passages.

A suffix array over the words of each text puts equal passages side by side.
The longest common prefix of neighbouring suffixes spans the intervals of
maximal repeated substrings; the union of their spans is the covered part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.llm.text_batches import BYTE_CODES, SpanHasher, TextChunk, max_by_row, mix, sums_by_row, text_chunks

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def longest_repeats(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it that its row holds twice.

    ``symbols`` are word hashes, ``offsets`` the first word of each row.  The
    suffixes of all rows are sorted together by prefix doubling: a round sorts
    only suffixes that are still tied, and keeps its ranks to read common
    prefixes from.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = mix(symbols + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    index = np.arange(n)

    def group_starts(is_new: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(is_new, index[: len(is_new)], 0))

    def is_new(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[True], values[1:] != values[:-1]])

    def tied(new: np.ndarray) -> np.ndarray:
        return ~(new & np.concatenate([new[1:], [True]]))

    new = is_new(keys[order])
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group_starts(new), -1
    levels, open_, step = [rank], order[tied(new)], 1
    row_end = offsets[1:][row]
    while len(open_):
        ahead = open_ + step
        following = np.where(ahead < row_end[open_], rank[np.minimum(ahead, n)], -1)
        by_both = np.argsort(rank[open_] * (n + 1) + following + 1)
        open_, following = open_[by_both], following[by_both]
        old = rank[open_]
        new_group = is_new(old)
        new = new_group | is_new(following)
        rank = rank.copy()
        rank[open_] = old + group_starts(new) - group_starts(new_group)
        levels.append(rank)
        open_, step = open_[tied(new)], step * 2

    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = index
    pair = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    upper, lower = suffixes[pair], suffixes[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(upper + common, n), np.minimum(lower + common, n)
        common += (levels[k][a] == levels[k][b]).astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    longest[upper] = common
    longest[lower] = np.maximum(longest[lower], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Mark the words that lie in a repeated passage of at least ``least`` words."""
    at = np.arange(len(longest))
    return np.maximum.accumulate(np.where(longest >= least, at + longest, 0)) > at


def _measure(chunk: TextChunk, least_words: int) -> list[np.ndarray]:
    starts, ends, offsets = chunk.words()
    hasher = SpanHasher(chunk.data, BYTE_CODES)
    longest = longest_repeats(hasher(starts, ends), offsets)

    begins = (chunk.data & 0xC0) != 0x80  # of code points
    points = np.concatenate([[0], np.cumsum(begins)])
    symbols = np.flatnonzero(np.isin(chunk.data, np.frombuffer(SYMBOLS.encode(), np.uint8)))

    line_starts, line_ends, line_offsets = chunk.lines()
    row = np.repeat(np.arange(chunk.rows), np.diff(line_offsets))
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    row = row[with_word]
    keys = mix(hasher(line_starts[with_word], line_ends[with_word]) + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    return [np.diff(offsets), sums_by_row(points[ends] - points[starts], offsets),
            np.diff(np.searchsorted(symbols, chunk.bounds)), np.bincount(row[again], minlength=chunk.rows),
            sums_by_row(covered(longest, WINDOW_WORDS), offsets),
            sums_by_row(covered(longest, least_words), offsets), max_by_row(longest, offsets)]


def repetition_measures(text: Column, least_words: int = 3) -> Column:
    """Word, symbol, line and repetition counts of each text as a struct of ``FIELDS``.

    Words are runs of anything but space and ``\\t\\n\\v\\f\\r``.  ``n_repeat_words``
    counts words inside five-word windows that occur twice or more in the text,
    ``n_covered_words`` words inside any repeated passage of ``least_words`` or
    more, and ``longest_repeat`` is the longest repeated passage in words; both
    occurrences may overlap.  Null and empty texts give zeros.
    """
    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in FIELDS) + ">")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [_measure(chunk, least_words) for chunk in text_chunks(column)]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64())
                 for k in range(len(FIELDS))], list(FIELDS))

    return measure.asNondeterministic()(text)  # keeps the optimizer from computing it twice


def passes_repetition(measures: Column, max_covered: float = 0.5, max_repeat_words: int = 100) -> Column:
    """Verdict: repeats cover at most a share of the words and none is too long."""
    share = measures["n_covered_words"] <= max_covered * measures["n_words"]
    return share & (measures["longest_repeat"] <= max_repeat_words)
