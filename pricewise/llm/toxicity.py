"""Toxicity scores from a convolutional text classifier.

Each word is the sum of hashed embeddings of the word and of its beginnings,
so an insult is known by its stem.  Filters over one, two and three words run
along the text, and the largest response of each filter over the whole text
feeds a logistic output.  The network learns from every labelled text: shards of
them descend side by side, and their networks are averaged after each round.  Its
decision threshold is calibrated for each language, which is estimated from the
words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.frames import likely_in, written
from pricewise.llm.text_batches import (LOWER_CODES, NOT_ALPHANUMERIC, SpanHasher, TextChunk, max_by_row,
                                        sums_by_row, text_chunks)

BUCKETS = 1 << 16
PREFIXES = (3, 4, 5, 6)  # in bytes
WIDTHS = (1, 2, 3)
_PADDING = max(WIDTHS) - 1
SHARD_CHARS = 10_000_000  # about the text that one network learns from between two averages
FIXED_POINT = 1 << 24  # parameters are averaged as whole numbers, whose sums do not depend on their order
ODDS_STEPS = 100  # to the unit, when texts are counted by their log odds


def _distinct_words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each distinct word, the distinct word at each position, and row offsets.

    The last bucket is kept empty: it stands for a beginning longer than the word.
    """
    starts, ends, offsets = chunk.words(NOT_ALPHANUMERIC)
    hasher = SpanHasher(chunk.data, LOWER_CODES)
    hashes, index, inverse = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[index], ends[index]
    buckets = np.full((len(starts), 1 + len(PREFIXES)), BUCKETS, np.int64)
    buckets[:, 0] = hashes % np.uint64(BUCKETS)
    for k, size in enumerate(PREFIXES, 1):
        longer = ends - starts > size
        buckets[longer, k] = hasher(starts[longer], starts[longer] + size) % np.uint64(BUCKETS)
    return buckets, inverse, offsets


def _padded(inverse: np.ndarray, offsets: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers with ``_PADDING`` times ``padding`` after each row, and the new row offsets."""
    rows = np.arange(len(offsets))
    words = np.full(len(inverse) + _PADDING * (len(offsets) - 1), padding)
    words[np.arange(len(inverse)) + _PADDING * np.repeat(rows[:-1], np.diff(offsets))] = inverse
    return words, offsets + _PADDING * rows


def _word_buckets(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the buckets of every word."""
    rows = []
    for chunk in text_chunks(texts):
        buckets, inverse, offsets = _distinct_words(chunk)
        rows += [buckets[inverse[offsets[k]: offsets[k + 1]]] for k in range(chunk.rows)]
    return rows


@dataclass
class ToxicityModel:
    """``embeddings`` by bucket, ``filters`` by width and offset, and the output layer."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: float
    languages: np.ndarray  # log probability of each language for each word bucket
    thresholds: np.ndarray  # by language

    def responses(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of being toxic before calibration, and the estimated language, for each text."""
        count = self.filters[1].shape[2]
        # What a bucket adds to each filter at each offset: the convolution becomes sums of table rows.
        table = np.concatenate([self.embeddings @ f[k] for f in self.filters.values() for k in range(len(f))], axis=1)
        odds, languages = [np.zeros(0)], [np.zeros(0, np.int64)]
        for chunk in text_chunks(column):
            buckets, inverse, offsets = _distinct_words(chunk)
            by_word = np.zeros((len(buckets) + 1, table.shape[1]), np.float32)
            for k in range(buckets.shape[1]):
                by_word[:-1] += table[buckets[:, k]]
            words, padded = _padded(inverse, offsets, len(buckets))
            pooled, at = [], 0
            for width in WIDTHS:
                total = by_word[:, at: at + count][words]
                for k in range(1, width):
                    total[:-k] += by_word[:, at + k * count: at + (k + 1) * count][words[k:]]
                total[words == len(buckets)] = 0  # a window starts at a word of its own text
                at += width * count
                pooled.append(max_by_row(total, padded))
            odds.append(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.output + self.bias)
            evidence = sums_by_row(self.languages[buckets[:, 0]][inverse], offsets)
            languages.append(evidence.argmax(axis=1))
        return np.concatenate(odds), np.concatenate(languages)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold of the text's language."""
        odds, language = self.responses(column)
        return 1 / (1 + np.exp(-np.clip(odds - self.thresholds[language], -50, 50)))

    def parameters(self) -> np.ndarray:
        """All that is learnt by descent as rows of one width, the embeddings first."""
        rest = np.concatenate([*(f.ravel() for f in self.filters.values()), self.output, [self.bias]])
        width = self.embeddings.shape[1]
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % width)).reshape(-1, width)])

    def with_parameters(self, parameters: np.ndarray) -> ToxicityModel:
        """A model with a copy of these ``parameters``."""
        sizes = [f.size for f in self.filters.values()] + [len(self.output), 1]
        *filters, output, bias, _ = np.split(parameters[len(self.embeddings):].flatten(), np.cumsum(sizes))
        return replace(self, embeddings=parameters[:len(self.embeddings)].copy(), output=output, bias=float(bias[0]),
                       filters={w: new.reshape(f.shape) for (w, f), new in zip(self.filters.items(), filters, strict=True)})

    def finished(self) -> ToxicityModel:
        """The model in single precision, for scoring."""
        return replace(self, embeddings=self.embeddings.astype(np.float32),
                       filters={w: f.astype(np.float32) for w, f in self.filters.items()})


def _texts_with_bucket(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each class the number of texts in which a bucket occurs; the last bucket counts all texts with a word."""
    seen = np.zeros((2, BUCKETS + 1))
    for buckets, label in zip(rows, toxic, strict=True):
        if len(buckets):
            seen[int(label)][np.union1d(buckets, [BUCKETS])] += 1
    return seen


def _bucket_log_odds(seen: np.ndarray, prior: float = 3.0) -> np.ndarray:
    """Log odds of a toxic text given that a bucket occurs in it, drawn to 0 by ``prior`` texts."""
    share = (seen + prior) / (seen[:, BUCKETS:] + 2 * prior)
    odds = np.log(share[1] / share[0])
    odds[BUCKETS] = 0
    return odds


def _starting_model(seen: np.ndarray, words: np.ndarray, filters: int, dimensions: int,
                    rng: np.random.Generator) -> ToxicityModel:
    """A network before its descent, from the texts of each class and the words of each language by bucket.

    The first dimension of the embeddings starts as the log odds of each
    bucket, and the first filter starts by reading it.
    """
    languages = np.log((words + 0.5) / (words + 0.5).sum(axis=0)).astype(np.float32)
    model = ToxicityModel(
        rng.normal(0, 0.05, (BUCKETS + 1, dimensions)),
        {w: rng.normal(0, 0.1, (w, dimensions, filters)) for w in WIDTHS},
        np.full(filters * len(WIDTHS), 0.1), 0.0, languages, np.full(words.shape[1], np.log(99)))
    model.embeddings[:, 0] = _bucket_log_odds(seen)
    model.embeddings[BUCKETS] = 0
    model.filters[1][0, 0, 0], model.output[0] = 1, 1
    return model


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, languages: list[str | None], filters: int = 4,
                 dimensions: int = 8, epochs: int = 20, rate: float = 0.01, seed: int = 3) -> ToxicityModel:
    """Fit the network on texts in memory; every fifth text only calibrates the thresholds."""
    rng = np.random.default_rng(seed)
    rows = _word_buckets(texts)
    known = sorted({x for x in languages if x is not None}) or ["und"]
    is_held = (np.arange(len(rows)) % 5 == 0) & (len(rows) >= 50)
    learn = np.flatnonzero(~is_held & np.array([len(x) > 0 for x in rows], bool))
    model = _starting_model(_texts_with_bucket([rows[i] for i in learn], toxic[learn]), _words_by_language(rows, languages, known),
                            filters, dimensions, rng)
    _descend(model, rows, toxic, learn, range(epochs), epochs, rate, rng)
    model = model.finished()
    if len(rows):
        held = np.flatnonzero(is_held) if is_held.any() else np.arange(len(rows))
        odds, language = model.responses(texts.take(pa.array(held)))
        model.thresholds = _thresholds(odds, language, toxic[held], 1 - toxic[held], len(known))
    return model


def _words_by_language(rows: list[np.ndarray], languages: list[str | None], known: list[str]) -> np.ndarray:
    counts = np.zeros((BUCKETS + 1, len(known)))
    for buckets, language in zip(rows, languages, strict=True):
        if language is not None:
            np.add.at(counts[:, known.index(language)], buckets[:, 0], 1)
    return counts


def _descend(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, learn: np.ndarray, epochs: range,
             last_epoch: int, rate: float, rng: np.random.Generator, batch: int = 32) -> None:
    """Stochastic gradient descent on the log loss; only the words behind each maximum get a gradient.

    The steps shrink to nothing towards ``last_epoch``.
    """
    count = model.filters[1].shape[2]
    blank = np.full((_PADDING, 1 + len(PREFIXES)), BUCKETS)
    for epoch in epochs:
        step = rate * (1 - epoch / last_epoch)
        order = rng.permutation(learn)
        for first in range(0, len(order), batch):
            chosen = order[first: first + batch]
            buckets = np.concatenate([x for i in chosen for x in (rows[i], blank)])
            sizes = np.array([len(rows[i]) + _PADDING for i in chosen])
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            vectors = sum(model.embeddings.take(column, axis=0) for column in buckets.T)
            pooled, places = [], []
            for width, kernel in model.filters.items():
                total = vectors @ kernel[0]
                for k in range(1, width):
                    total[:-k] += vectors[k:] @ kernel[k]
                peaks = np.stack([a + total[a:b].argmax(axis=0)
                                  for a, b in zip(offsets[:-1], offsets[1:] - _PADDING, strict=True)])
                places.append(peaks)
                pooled.append(np.take_along_axis(total, peaks, axis=0))
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ model.output + model.bias, -50, 50))) - toxic[chosen]
            back = error[:, None] * model.output * (hidden > 0)
            model.output -= step * (error @ hidden) / len(chosen)
            model.bias -= step * error.mean() * 10
            for j, (width, kernel) in enumerate(model.filters.items()):
                gradient = back[:, j * count: (j + 1) * count]
                for k in range(width):
                    at = np.minimum(places[j] + k, len(vectors) - 1)
                    change = np.einsum("rf,df->rfd", gradient, kernel[k])
                    kernel[k] -= step * np.einsum("rf,rfd->df", gradient, vectors[at]) / len(chosen)
                    np.subtract.at(model.embeddings, buckets[at], step * change[:, :, None, :])
            model.embeddings[BUCKETS] = 0


def _thresholds(odds: np.ndarray, language: np.ndarray, toxic: np.ndarray, clean: np.ndarray, languages: int) -> np.ndarray:
    """For each language the middle of the gap with the fewest errors; with under 20 texts a side, that of all.

    ``toxic`` and ``clean`` count the texts of each class that have these ``odds``.
    """
    def best(at: np.ndarray) -> float:
        values, place = np.unique(odds[at], return_inverse=True)
        below = [np.concatenate([[0], np.cumsum(np.bincount(place, counts[at]))]) for counts in (toxic, clean)]
        cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
        errors = below[0] + below[1][-1] - below[1]
        least = np.flatnonzero(errors == errors.min())
        return float(cuts[least[len(least) // 2]])

    everywhere = np.ones(len(odds), bool)
    common = best(everywhere) if toxic.any() and clean.any() else float(np.log(99) if not toxic.any() else 0)
    own = [language == k for k in range(languages)]
    return np.array([best(x) if min(toxic[x].sum(), clean[x].sum()) >= 20 else common for x in own])


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, filters: int = 4, dimensions: int = 8, epochs: int = 20,
                       rounds: int = 4, rate: float = 0.01, seed: int = 3) -> ToxicityModel:
    """Fit the network on every labelled document, wherever it lies.

    ``documents`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, toxic``;
    rows with a null id or label are left out.  One text in five only calibrates
    the thresholds.  The others are dealt into shards of about ``SHARD_CHARS``.
    In each of the ``rounds`` every shard descends from the same network for its
    part of the ``epochs``; what it changed is then averaged over the shards that
    changed it.  The driver holds the network and counts by bucket, never texts.
    """
    doc_id = F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id")
    toxic = labels.where(F.col("toxic").isin(0, 1)).groupBy(doc_id).agg(F.max("toxic").cast("int").alias("toxic"))
    candidates = documents.where(likely_in(F.col("doc_id"), toxic.select("doc_id")))
    total = (candidates.select("doc_id", F.length("text").alias("chars")).join(toxic, "doc_id")
             .agg(F.count("*").alias("texts"), F.sum("chars").alias("chars")).first())
    is_held = (F.pmod("place", F.lit(5)) == 0) & F.lit(total.texts >= 50)
    # The shuffle that joins the labels also deals the shards; each is written to a file of its own.
    shards = 1 + (total.chars or 0) // SHARD_CHARS
    labelled = written(candidates.select("doc_id", "text", "lang").repartition(shards, "doc_id")
                       .join(toxic.repartition(shards, "doc_id"), "doc_id")
                       .select("text", "lang", "toxic", F.xxhash64("doc_id", "text").alias("place"), F.spark_partition_id().alias("shard"))
                       .withColumn("held", is_held), "labelled_texts")
    seen, words = _bucket_counts(labelled)
    model = _starting_model(seen, words, filters, dimensions, np.random.default_rng(seed))
    if not total.texts:
        return model.finished()
    for k in range(rounds):
        part = range(k * epochs // rounds, (k + 1) * epochs // rounds)
        model = _averaged_round(labelled.where("not held"), model, part, epochs, rate, seed)
    model = model.finished()
    held = labelled.where("held")
    model.thresholds = _calibrated(labelled if held.isEmpty() else held, model)
    return model


def _bucket_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts of each class that are not ``held``, and words of each language, by bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, languages = _word_buckets(batch["text"]), batch["lang"].to_pylist()
            learn = np.flatnonzero(~np.array(batch["held"].to_pylist(), bool))
            seen = _texts_with_bucket([rows[i] for i in learn], np.array(batch["toxic"])[learn])
            known = sorted({x for x in languages if x is not None})
            words = _words_by_language(rows, languages, known)
            for toxic, lang, counts in [(0, None, seen[0]), (1, None, seen[1]), *((None, x, words[:, k]) for k, x in enumerate(known))]:
                at = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([toxic] * len(at), pa.int32()), pa.array([lang] * len(at), pa.string()),
                                       pa.array(at, pa.int32()), pa.array(counts[at].astype(np.int64))], ["toxic", "lang", "bucket", "n"])

    counts = (labelled.select("text", "lang", "toxic", "held").mapInArrow(count, "toxic int, lang string, bucket int, n long")
              .groupBy("toxic", "lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    by_class, by_language = counts[counts["toxic"].notna()], counts[counts["toxic"].isna()]
    known = sorted(by_language["lang"].unique()) or ["und"]
    seen, words = np.zeros((2, BUCKETS + 1)), np.zeros((BUCKETS + 1, len(known)))
    seen[by_class["toxic"].astype(int), by_class["bucket"]] = by_class["n"]
    words[by_language["bucket"], np.searchsorted(known, by_language["lang"])] = by_language["n"]
    return seen, words


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Each shard of a task with its number; the rows of a shard follow each other."""
    parts, shard = [], None
    for batch in batches:
        numbers = np.asarray(batch["shard"])
        for first, end in pairwise([0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]):
            if first < end:
                if parts and numbers[first] != shard:
                    yield shard, pa.Table.from_batches(parts)
                    parts = []
                shard = int(numbers[first])
                parts.append(batch.slice(first, end - first))
    if parts:
        yield shard, pa.Table.from_batches(parts)


def _averaged_round(labelled: DataFrame, model: ToxicityModel, epochs: range, last_epoch: int, rate: float, seed: int) -> ToxicityModel:
    """Let every shard descend from ``model`` and average each row of parameters over the shards that changed it."""
    before = model.parameters()
    columns = [f"p{k}" for k in range(before.shape[1])]

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = model.parameters()
        for number, shard in _whole_shards(batches):
            shard = shard.sort_by("place")
            rows = _word_buckets(shard["text"].combine_chunks())
            own = model.with_parameters(start)
            _descend(own, rows, np.asarray(shard["toxic"]), np.flatnonzero([len(x) > 0 for x in rows]), epochs, last_epoch, rate,
                     np.random.default_rng([seed, epochs.start, number]))
            after = own.parameters()
            changed = np.flatnonzero((after != start).any(axis=1))
            values = np.rint(after[changed] * FIXED_POINT).astype(np.int64)
            yield pa.record_batch([pa.array(changed, pa.int32()), *map(pa.array, values.T)], ["row", *columns])

    moved = (labelled.select("text", "toxic", "place", "shard").mapInArrow(descend, ", ".join(["row int", *(f"{c} long" for c in columns)]))
             .groupBy("row").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in columns)).toArrow())
    before[np.asarray(moved["row"])] = np.stack([np.asarray(moved[c]) for c in columns], axis=1) / np.asarray(moved["n"])[:, None] / FIXED_POINT
    return model.with_parameters(before)


def _calibrated(labelled: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Thresholds by language, from the number of texts of each class at each step of the log odds."""
    def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds, language = model.responses(batch["text"])
            steps = np.rint(np.clip(odds, -50, 50) * ODDS_STEPS).astype(np.int64)
            yield pa.record_batch([pa.array(steps), pa.array(language), batch["toxic"]], ["odds", "language", "toxic"])

    counts = (labelled.select("text", "toxic").mapInArrow(respond, "odds long, language long, toxic int")
              .groupBy("odds", "language").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toArrow())
    odds, language, toxic, clean = (np.asarray(counts[c]) for c in ("odds", "language", "toxic", "clean"))
    return _thresholds(odds / ODDS_STEPS, language, toxic, clean, len(model.thresholds))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; toxic from 0.5.  Null counts as an empty text."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(model.scores(column), pa.float64())

    return score.asNondeterministic()(text)  # keeps the optimizer from computing it twice
