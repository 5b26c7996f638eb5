"""Language identification from averaged hashed subword embeddings.

A text is the mean of the vectors of its words and their byte n-grams; a
linear softmax over that mean names the language.  Both are fitted together by
stochastic gradient descent on a bounded sample.  A confidence threshold,
calibrated on rows left out of the descent, marks predictions to reject.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text_batches import (LOWER_CODES, NOT_ALPHANUMERIC, SpanHasher, TextChunk, sums_by_row,
                                        text_chunks)

BUCKETS = 1 << 16
NGRAMS = (2, 3, 4)
UNDETERMINED = "und"


def word_subwords(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its byte n-grams, and the word that each belongs to."""
    spans, owners = [(starts, ends)], [np.arange(len(starts))]
    for size in NGRAMS:
        counts = np.maximum(ends - starts - size + 1, 0)
        owner = np.repeat(owners[0], counts)
        at = starts[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        spans.append((at, at + size))
        owners.append(owner)
    buckets = hasher(*(np.concatenate(x) for x in zip(*spans, strict=True))) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate(owners)


def _distinct_words(chunk: TextChunk):
    """Starts and ends of the chunk's distinct words, the distinct word at each position, row offsets."""
    starts, ends, offsets = chunk.words(NOT_ALPHANUMERIC)
    hasher = SpanHasher(chunk.data, LOWER_CODES)
    _, index, inverse = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
    return hasher, starts[index], ends[index], inverse, offsets


class LanguageModel:
    """A fitted classifier; ``table`` has the class scores of each bucket."""

    def __init__(self, languages: list[str], table: np.ndarray, bias: np.ndarray, sharpness: float = 1.0,
                 least_score: float = 0.0):
        self.languages, self.table, self.bias = languages, table.astype(np.float32), bias
        self.sharpness, self.least_score = sharpness, least_score

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row of class probabilities for each text."""
        rows = [np.zeros((0, len(self.languages)))]
        for chunk in text_chunks(column):
            hasher, starts, ends, inverse, offsets = _distinct_words(chunk)
            buckets, owner = word_subwords(hasher, starts, ends)
            scores = self.table[buckets]
            by_word = np.stack([np.bincount(owner, scores[:, k], len(starts)) for k in range(scores.shape[1])]
                               + [np.bincount(owner, minlength=len(starts))], axis=1)
            total = sums_by_row(by_word[inverse], offsets)
            logits = self.sharpness * (total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias)
            rows.append(_softmax(logits))
        return np.concatenate(rows)


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def _bags(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and their shares of all its subwords."""
    bags = []
    for chunk in text_chunks(column):
        hasher, starts, ends, inverse, offsets = _distinct_words(chunk)
        buckets, owner = word_subwords(hasher, starts, ends)
        order = np.argsort(owner, kind="stable")
        buckets, first = buckets[order], np.searchsorted(owner[order], np.arange(len(starts) + 1))
        for row in range(chunk.rows):
            words, counts = np.unique(inverse[offsets[row]: offsets[row + 1]], return_counts=True)
            sizes = first[words + 1] - first[words]
            at = np.repeat(first[words] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            found, place = np.unique(buckets[at], return_inverse=True)
            weights = np.bincount(place, np.repeat(counts, sizes), len(found))
            bags.append((found, weights / max(weights.sum(), 1)))
    return bags


def fit_language_model(texts: pa.Array, languages: list[str], dimensions: int = 16, epochs: int = 6,
                       rate: float = 20.0, precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit on texts with known languages; every fifth text only calibrates the scores.

    ``least_score`` becomes the lowest score at which predictions from there
    up are right with at least ``precision``.  With no texts the model knows
    only the undetermined language.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1))
    target = np.searchsorted(names, languages)
    bags = _bags(texts)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weights, bias = rng.normal(0, 0.1, (dimensions, len(names))), np.zeros(len(names))
    learn = [i for i in range(len(bags)) if i % 5 or len(bags) < 50]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            buckets, share = bags[i]
            mean = share @ vectors[buckets]
            error = _softmax((mean @ weights + bias)[None])[0]
            error[target[i]] -= 1
            back = weights @ error
            weights -= 0.01 * step * np.outer(mean, error)
            bias -= 0.001 * step * error
            vectors[buckets] -= step * share[:, None] * back
    model = LanguageModel(names, vectors @ weights, bias)
    rest = [i for i in range(len(bags)) if i % 5 == 0]
    return _calibrated(model, texts.take(pa.array(rest)), target[rest], precision)


def _calibrated(model: LanguageModel, texts: pa.Array, target: np.ndarray, precision: float) -> LanguageModel:
    """Choose the sharpness with the least log loss, then the score from which predictions are precise enough."""
    logits = np.log(np.maximum(model.probabilities(texts), 1e-12))
    rows = np.arange(len(target))
    losses = {s: -np.log(np.maximum(_softmax(s * logits)[rows, target], 1e-12)).mean()
              for s in (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)}
    model.sharpness = min(losses, key=losses.get)
    chances = _softmax(model.sharpness * logits)
    order = np.argsort(-chances.max(axis=1))
    right = (chances.argmax(axis=1) == target)[order].cumsum() / (rows + 1)
    enough = np.flatnonzero(right >= precision)
    model.least_score = float(chances.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def sample_language_model(documents: DataFrame, max_rows: int = 3000, max_chars: int = 50_000) -> LanguageModel:
    """Fit on a fixed random sample of ``doc_id, text, lang`` rows with neither text nor lang null.

    The sample is bounded: ``max_rows`` rows of at most ``max_chars`` characters.
    """
    usable = documents.where(F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    chosen = (documents.where(F.col("lang").isNotNull()).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang", F.xxhash64("doc_id", "text"))
    table = sample.toArrow().sort_by([(sample.columns[2], "ascending")])
    return fit_language_model(table["text"].combine_chunks(), table["lang"].to_pylist())


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``language``, its ``score`` from 0 to 1, and ``accepted`` as a struct.

    A text that is null or has no letter is ``und`` with score 0, and is not accepted.
    """
    @F.arrow_udf("struct<language:string,score:double,accepted:boolean>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(model.languages)
        for column in batches:
            chances = model.probabilities(column)
            score = chances.max(axis=1, initial=0)
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(chances.argmax(axis=1), pa.int64())), pa.array(score, pa.float64()),
                 pa.array(score >= model.least_score)], ["language", "score", "accepted"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    guess = identified.asNondeterministic()(text)  # keeps the optimizer from computing it twice
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), guess).otherwise(nothing)
