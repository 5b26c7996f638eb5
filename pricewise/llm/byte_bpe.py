"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded in halves.  Two encoded halves are joined by encoding a
window around their border again.  The window grows on each side until it
reaches a place where a single space stands between two other characters: the
split pattern always starts a new piece there, whatever lies on the other
side, so tokens outside the window are those of the whole text.  Decoding
concatenates the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Contractions, words, numbers and other signs, each with at most one leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_CUT = re.compile(r"(?<=\S) (?=\S)")


class TreeCodec:
    """Encodes and decodes whole texts with one table of merge ranks."""

    def __init__(self, rank_file: bytes, leaf_chars: int = 4096, window: int = 32):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._leaf_chars, self._window = leaf_chars, window

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as unsigned 32-bit integers."""
        return self._encode(text, 0, len(text))

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.uint32)

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self._leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low = self._cut_before(text, start, middle)
        high = self._cut_after(text, middle, end)
        kept = len(left) - self._count(left[::-1], text[low:middle])
        return np.concatenate([left[:kept], self._leaf(text[low:high]),
                               right[self._count(right, text[middle:high]):]])

    def _cut_before(self, text: str, start: int, middle: int) -> int:
        width = self._window
        while True:
            low = max(start, middle - width)
            cuts = [m.start() for m in _CUT.finditer(text, low, middle)]
            if cuts:
                return cuts[-1]
            if low == start:
                return start
            width *= 2

    def _cut_after(self, text: str, middle: int, end: int) -> int:
        width = self._window
        while True:
            high = min(end, middle + width)
            cut = _CUT.search(text, middle, high)
            if cut and cut.start() > middle:
                return cut.start()
            if high == end:
                return end
            width *= 2

    def _count(self, tokens: np.ndarray, text: str) -> int:
        """How many of the first ``tokens`` make up ``text``."""
        missing, count = len(text.encode()), 0
        for token in tokens[:missing].tolist():
            if not missing:
                break
            missing -= len(self._bytes[token])
            count += 1
        return count

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self._leaf_chars:
            return b"".join([self._bytes[i] for i in ids.tolist()])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> TreeCodec:
    return TreeCodec(rank_file)


class ByteBpe:
    """Column functions for one rank file, which the session's executors get once.

    ``folder`` holds ``name``; it defaults to the folder in TOKENIZER_DIR.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, name: str = RANK_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of each whole text as little-endian unsigned 32-bit integers.

        Null and empty texts give no ids (an empty binary).  Text that looks
        like a special token is encoded as ordinary text.
        """
        ranks = self._ranks

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value)
            for column in batches:
                yield pa.array([codec.encode(x.as_py() or "").astype("<u4").tobytes() for x in column], pa.binary())

        return encoded.asNondeterministic()(text)  # keeps the optimizer from computing it twice

    def decode(self, ids: Column) -> Column:
        """The bytes of each text from ids as ``encode`` returns them; null gives no bytes."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value)
            for column in batches:
                yield pa.array([codec.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in column], pa.binary())

        return decoded.asNondeterministic()(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` as ``encode`` returns them and the bytes ``decoded`` from them, in one pass over the texts."""
        ranks = self._ranks

        @F.arrow_udf("struct<ids:binary,decoded:binary>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value)
            for column in batches:
                ids = [codec.encode(x.as_py() or "").astype("<u4") for x in column]
                yield pa.StructArray.from_arrays([pa.array([x.tobytes() for x in ids], pa.binary()),
                                                  pa.array([codec.decode(x) for x in ids], pa.binary())], ["ids", "decoded"])

        return both.asNondeterministic()(text)  # keeps the optimizer from computing it twice
