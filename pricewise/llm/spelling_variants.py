"""Groups spelling variants: rare words that are one edit away from a much more frequent one.

Words are indexed by grams of variable length.  A dictionary of frequent grams
is built from all words; a gram grows letter by letter until it is no longer
frequent, so every list of words with one gram stays short.  An edit affects
only the grams it touches.  For each place where a word may have one, a word
that differs there still has an unaffected gram in common, or, if frequent grams
are all there is, the same letters on both sides.  Merging only those lists
finds every word one edit away; the edit distance decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.frames import small_batches, written

LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LONGEST_GRAM = 12
LEAST_FREQUENT = 100
COUNTED_AT_ONCE = 500_000  # different grams in a worker's memory
DICTIONARY_GRAMS = 50_000  # of each length at most, whatever the number of words


def word_counts(text: Column, documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` for each run of letters, with A-Z in lower case."""
    found = documents.select(F.explode(F.regexp_extract_all(text, F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))).alias("word"))
    # Counted as written first: fewer words are left to convert.
    return (found.groupBy("word").count()
            .groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("count").alias("n"))
            .where(F.col("n") >= min_count))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all grams of up to ``LONGEST_GRAM`` letters, in several parts if there are many."""
    counts: Counter[str] = Counter()

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["gram", "n"])

    for batch in batches:
        for word in batch["word"].to_pylist():
            for size in range(1, min(LONGEST_GRAM, len(word)) + 1):
                counts.update([word[start:start + size] for start in range(len(word) - size + 1)])
            if len(counts) > COUNTED_AT_ONCE:
                yield packed()
                counts.clear()
    yield packed()


def frequent_grams(words: DataFrame, least_frequent: int = LEAST_FREQUENT) -> set[str]:
    """Grams of up to ``LONGEST_GRAM`` letters found more often than the frequency limit.

    The limit rises with the number of letters, so the dictionary has a fixed
    greatest size: ``DICTIONARY_GRAMS`` of each length.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counted = words.select("word").mapInArrow(_gram_counts, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return set(counted.where(F.col("n") > max(least_frequent, letters // DICTIONARY_GRAMS)).toArrow()["gram"].to_pylist())


def variable_grams(word: str, frequent: Collection[str]) -> list[tuple[int, int]]:
    """Start and end of the shortest gram from each letter on that is not frequent; none where the word ends before."""
    grams = []
    for start in range(len(word)):
        end = start + 1
        while end <= len(word) and word[start:end] in frequent:
            end += 1
        if end <= len(word):
            grams.append((start, end))
    return grams


def index_keys(word: str, frequent: Collection[str]) -> list[str]:
    """Keys of which any two words one edit apart share at least one.

    An edit leaves the gram that ends first unaffected, or the one that starts
    last, unless it touches both; then the letters on both sides of it count.
    """
    grams, keys = variable_grams(word, frequent), []
    size, first_end, last_start = len(word), len(word) + 1, -1
    if grams:
        start, first_end = min(grams, key=lambda gram: (gram[1], -gram[0]))
        keys.append(f"{start} {word[start:first_end]}")
        last_start, end = grams[-1]
        keys.append(f"{last_start - size} {word[last_start:end]}")
    for place in range(max(last_start, 0), min(first_end, size + 1)):
        if place < size:
            keys.append(f"{word[:place]}?{word[place + 1:]}")  # this letter is another one or too many
        if place > last_start:
            keys.append(f"{word[:place]}?{word[place:]}")  # a letter is missing here
    return keys


def near_words(words: DataFrame, least_frequent: int = LEAST_FREQUENT) -> DataFrame:
    """Pairs ``word, n, near, near_n``, both ways, of words that differ by one inserted, deleted or replaced letter."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, least_frequent))

    @F.arrow_udf("array<string>")
    def keys(column: pa.Array) -> pa.Array:
        return pa.array([index_keys(word, frequent.value) for word in column.to_pylist()], pa.list_(pa.string()))

    lists = written(words.select("word", "n", F.explode(keys.asNondeterministic()("word")).alias("key"))
                    .select(F.xxhash64("key").alias("key"), "word", "n"), "spelling_variants")
    others = lists.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    is_near = ((F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
               & (F.levenshtein("word", "near", 1) == 1))
    pairs = lists.join(others, "key").where(is_near).select("word", "n", "near", "near_n").distinct()
    pairs = written(pairs, "spelling_variants")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``word, form`` rows ends; every step doubles the distance."""
    reached = written(forms.select("word", F.col("form").alias("root")), "spelling_variants")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = written(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_variants")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                      least_frequent: int = LEAST_FREQUENT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of the column ``text``.

    Words are runs of Latin letters with A-Z in lower case, of ``min_length``
    letters or more, found ``min_count`` times or more.  ``n_near`` counts the
    words one edit away.  ``form`` is the most frequent of them (of equal ones
    the first in code-point order) if found at least ``ratio`` times as often,
    else null, and ``form_n`` its count.  ``root`` is where following the forms
    ends, the word itself if it has none.  Null and empty texts have no words,
    repeated rows count each time, and other columns are ignored.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("words need two letters, and forms must be more frequent than their variants")
    small_batches(documents.sparkSession)
    words = written(word_counts(F.col("text"), documents, min_length, min_count), "spelling_variants")
    best = (near_words(words, least_frequent).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    judged = words.join(best, "word", "left").withColumn("is_form", -F.col("best.less") >= ratio * F.col("n"))
    judged = written(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(F.col("is_form"), F.col("best.near")).alias("form"),
                                   F.when(F.col("is_form"), -F.col("best.less")).alias("form_n")), "spelling_variants")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
