"""Search for benchmark passages in documents by latent semantic retrieval.

Some hundred benchmark passages at a time span a latent space: a randomised
singular value decomposition of their TF-IDF matrix, whose products Spark
computes by partition.  A space has a dimension for each of its passages, so
even a short one keeps its full length in it.  Every passage of every document is projected into it and compared
with all benchmark passages by cosine.  Candidates then need a long common
subsequence of words, which survives small rewordings, and most of the
benchmark passage's telling words, where its answer lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.frames import free_name
from pricewise.llm.text_batches import LOWER_CODES, NOT_ALPHANUMERIC, SpanHasher, TextChunk, text_chunks

PASSAGE_WORDS = 48
SPACE_PASSAGES = 256  # passages that share a latent space
BLOCK_CHARS = 1 << 18  # of benchmark texts searched for at once; bounds what each task gets
LEAST_WORDS = 5
_FILTER = 1 << 20


def _word_hashes(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, offsets = chunk.words(NOT_ALPHANUMERIC)
    return SpanHasher(chunk.data, LOWER_CODES)(starts, ends), offsets


class Vocabulary:
    """Numbers for a set of word hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._may_have = np.zeros(_FILTER, bool)
        self._may_have[self.hashes % np.uint64(_FILTER)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self._may_have[hashes % np.uint64(_FILTER)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == hashes[maybe], at, -1)
        return out


@dataclass
class BenchmarkIndex:
    """Benchmark passages as word numbers, and their unit vectors in the latent space."""

    vocabulary: Vocabulary
    weights: np.ndarray  # inverse document frequency of each word; 0 for those that tell little
    projection: np.ndarray
    passages: list[np.ndarray]
    items: np.ndarray
    vectors: np.ndarray

    def candidates(self, numbers: np.ndarray, offsets: np.ndarray, least_cosine: float,
                   least_cover: float) -> Iterator[tuple[int, int, int, int]]:
        """Row, first and last word, and benchmark passage, for document passages close in the latent space."""
        telling = np.flatnonzero((numbers >= 0) & (self.weights[numbers] > 0))
        if not len(telling):
            return
        half = PASSAGE_WORDS // 2
        halves = -(-np.diff(offsets) // half) + 1  # of each row, with an empty one at its end
        first = np.concatenate([[0], np.cumsum(halves)])
        row = np.searchsorted(offsets, telling, "right") - 1
        place = first[row] + (telling - offsets[row]) // half
        used, begin = np.unique(place, return_index=True)
        sums = np.add.reduceat(self.projection[numbers[telling]], begin, axis=0)
        # A passage is two halves in a row; each half also opens the passage before it.
        starts = np.unique(np.concatenate([used, used[~np.isin(used, first[:-1])] - 1]))
        vectors = np.zeros((len(starts), sums.shape[1]), np.float32)
        for shift in (0, 1):
            at = np.minimum(np.searchsorted(used, starts + shift), len(used) - 1)
            vectors += np.where((used[at] == starts + shift)[:, None], sums[at], 0)
        norms = np.linalg.norm(vectors, axis=1)
        lengths = np.linalg.norm(self.vectors, axis=1)
        strong = np.flatnonzero(norms >= least_cover * lengths.min())
        for block in np.array_split(strong, len(strong) // 4096 + 1):
            products = vectors[block] @ self.vectors.T
            near = (products >= least_cosine * norms[block, None] * lengths) & (products >= least_cover * lengths ** 2)
            for passage, item in zip(*np.nonzero(near), strict=True):
                start = starts[block[passage]]
                r = int(np.searchsorted(first, start, "right")) - 1
                word = offsets[r] + (start - first[r]) * half
                yield r, max(offsets[r], word - half), min(offsets[r + 1], word + PASSAGE_WORDS + half), int(item)


def common_subsequence(passage: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``passage``."""
    places: dict[int, int] = {}
    for at, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(passage)) - 1
    open_ = full
    for word in words.tolist():
        if word in places:
            matched = open_ & places[word]
            open_ = (open_ + matched | open_ - matched) & full
    return len(passage) - open_.bit_count()


def _cut_passages(table: pa.Table) -> tuple[list[np.ndarray], list[int]]:
    """Benchmark texts as word hashes, in pieces of a passage; a short rest joins the piece before it."""
    passages, items, ids, row = [], [], table["item_id"].to_pylist(), 0
    for chunk in text_chunks(table["text"].combine_chunks()):
        hashes, offsets = _word_hashes(chunk)
        for words in np.split(hashes, offsets[1:-1]):
            for part in np.array_split(words, max(1, round(len(words) / PASSAGE_WORDS))):
                if len(part) >= LEAST_WORDS:
                    passages.append(part)
                    items.append(ids[row])
            row += 1
    return passages, items


def document_frequencies(documents: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary stands, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(vocabulary.hashes) + 1, np.int64), 0
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                hashes, offsets = _word_hashes(chunk)
                numbers = vocabulary.numbers(hashes)
                row = np.repeat(np.arange(chunk.rows), np.diff(offsets))[numbers >= 0]
                pairs = np.unique(row * len(seen) + numbers[numbers >= 0])
                seen += np.bincount(pairs % len(seen), minlength=len(seen))
            rows += batch.num_rows
        seen[-1] = rows
        yield pa.record_batch([pa.array(np.arange(len(seen))), pa.array(seen)], ["word", "documents"])

    # One row for each benchmark word comes back.
    total = (documents.select("text").mapInArrow(count, "word long, documents long")
             .groupBy("word").agg(F.sum("documents").alias("documents")).toArrow().sort_by("word"))
    counts = np.asarray(total["documents"]) if len(total) else np.zeros(len(vocabulary.hashes) + 1, np.int64)
    return counts[:-1], int(counts[-1])


def latent_bases(spark: SparkSession, spaces: list[tuple[list[np.ndarray], np.ndarray]], rounds: int = 3,
                 seed: int = 5) -> list[np.ndarray]:
    """Right singular vectors of the TF-IDF matrix of each space, given as passages and word weights; one column each.

    Randomised subspace iteration: tasks multiply their part of the matrices and
    their transposes with the current bases, and only those products are added
    up.  The bases stand below each other, so one job serves all spaces.
    """
    first = np.cumsum([0, *(len(weights) for _, weights in spaces)])
    all_weights = np.concatenate([weights for _, weights in spaces])
    rank = max(len(passages) for passages, _ in spaces)
    placed = [p + start for (passages, _), start in zip(spaces, first[:-1], strict=True) for p in passages]
    rows = spark.createDataFrame(pa.table({"words": pa.array(placed, pa.list_(pa.int64()))})).repartition(8)

    def orthonormal(stacked: np.ndarray) -> np.ndarray:
        bases = [np.linalg.qr(x)[0] for x in np.split(stacked, first[1:-1])]
        return np.vstack([np.pad(x, ((0, 0), (0, rank - x.shape[1]))) for x in bases])  # fewer words than passages

    basis = orthonormal(np.random.default_rng(seed).normal(size=(len(all_weights), rank)))
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(basis.astype(np.float32))  # words of one block times rank

        def multiply(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            basis, product = sent.value, np.zeros(sent.value.shape, np.float32)
            for batch in batches:
                for words in batch.column(0):
                    words = np.asarray(words.values)
                    image = all_weights[words] @ basis[words]
                    np.add.at(product, words, all_weights[words][:, None] * image)
            yield pa.record_batch([pa.array([product.tobytes()], pa.binary())], ["product"])

        total = np.zeros(basis.shape)
        for part in rows.mapInArrow(multiply, "product binary").toArrow()["product"]:
            total += np.frombuffer(part.as_buffer(), np.float32).reshape(basis.shape)
        basis = orthonormal(total)
    return np.split(basis, first[1:-1])


def build_indexes(documents: DataFrame, table: pa.Table) -> list[BenchmarkIndex]:
    """Indexes that together hold a bounded block of benchmark texts; none if no text has enough words.

    A word has a weight if it is in the rarer half of the words of some passage
    of its index; the others tell too little to search by.
    """
    passages, items = _cut_passages(table)
    if not passages:
        return []
    known = Vocabulary(np.concatenate(passages))
    counts, total = document_frequencies(documents, known)
    vocabularies, spaces = [], []
    places = np.array_split(np.arange(len(passages)), -(-len(passages) // SPACE_PASSAGES))
    for place in places:
        vocabulary = Vocabulary(np.concatenate([passages[k] for k in place]))
        own = [vocabulary.numbers(passages[k]) for k in place]
        seen = counts[known.numbers(vocabulary.hashes)]
        rare = np.zeros(len(seen), bool)
        for passage in own:
            rare[passage[np.argsort(seen[passage], kind="stable")[: max(LEAST_WORDS, len(passage) // 2)]]] = True
        vocabularies.append(vocabulary)
        spaces.append((own, np.where(rare, np.log((total + 1) / (seen + 1)) + 1e-3, 0)))
    indexes = []
    for place, vocabulary, (own, weights), basis in zip(
            places, vocabularies, spaces, latent_bases(documents.sparkSession, spaces), strict=True):
        projection = (weights[:, None] * basis).astype(np.float32)
        vectors = np.stack([projection[p].sum(axis=0) for p in own])
        indexes.append(BenchmarkIndex(vocabulary, weights, projection, own, np.array(items)[place], vectors))
    return indexes


def benchmark_indexes(documents: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast]:
    """The indexes of each block of about ``BLOCK_CHARS`` characters of benchmark texts, which bounds what is broadcast.

    ``benchmark`` has an integer ``item_id`` and ``text``; nulls and texts under
    five words are left out, and repeated rows count once.  Word weights come
    from all ``documents``.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for k in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        indexes = build_indexes(documents, table)
        if indexes:
            yield documents.sparkSession.sparkContext.broadcast(indexes)


def benchmark_items(text: Column, indexes: Broadcast, least_cosine: float = 0.5, least_cover: float = 0.3,
                    least_common: float = 0.6, least_telling: float = 0.5) -> Column:
    """The benchmark texts of one block inside each text: an array of ``item_id`` and ``common``.

    ``common`` is the share of the benchmark passage's words that stand in the
    text in the same order; at least ``least_common`` of them have to, and
    ``least_telling`` of its rarest quarter.  Null and empty texts hold none.
    """
    @F.arrow_udf("array<struct<item_id:long,common:double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block: list[BenchmarkIndex] = indexes.value
        for column in batches:
            out: list[dict[int, float]] = [{} for _ in range(len(column))]
            for chunk in text_chunks(column):
                hashes, offsets = _word_hashes(chunk)
                for known in block:
                    numbers = known.vocabulary.numbers(hashes)
                    for row, start, end, k in known.candidates(numbers, offsets, least_cosine, least_cover):
                        passage, words = known.passages[k], numbers[start:end]
                        common = common_subsequence(passage, words) / len(passage)
                        weights = known.weights[passage]
                        telling = passage[weights >= np.quantile(weights, 0.75)]
                        if common >= least_common and np.isin(telling, words).mean() >= least_telling:
                            best, item = out[chunk.first_row + row], int(known.items[k])
                            best[item] = max(common, best.get(item, 0))
            yield pa.array([[{"item_id": i, "common": c} for i, c in sorted(x.items())] for x in out],
                           pa.list_(pa.struct([("item_id", pa.int64()), ("common", pa.float64())])))

    return search.asNondeterministic()(text)  # keeps the optimizer from computing it twice


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``common`` for each benchmark text inside a document.

    Words are lower-cased runs of letters and digits.  See ``benchmark_items``.
    """
    leaks = documents.where("false").select("doc_id", F.lit(None).cast("long").alias("item_id"),
                                            F.lit(None).cast("double").alias("common"))
    for indexes in benchmark_indexes(documents, benchmark):
        found = documents.select("doc_id", F.explode(benchmark_items(F.col("text"), indexes)).alias("found"))
        leaks = leaks.union(found.select("doc_id", "found.item_id", "found.common"))
    return leaks


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` without any benchmark text inside."""
    mark = free_name(documents, "found")
    for indexes in benchmark_indexes(documents, benchmark):
        documents = documents.withColumn(mark, benchmark_items(F.col("text"), indexes)).where(F.size(mark) == 0).drop(mark)
    return documents
