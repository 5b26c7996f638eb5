"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece inside a text, and
dynamic programming carries the best score and its piece count to each
position.  Pieces hold the space mark only at their beginning, so the best
cut of a text is that of its words, and each distinct word is cut once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space
MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 600_000  # remembered by one worker

_UNIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class UnigramCounter(dict):
    """Piece count of each word, computed at first sight.

    Ties between cuts go to the one whose last piece is longest.  A character
    without a piece of its own may be cut into its UTF-8 bytes, at the lowest
    score of the vocabulary less ``UNKNOWN_PENALTY``.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("a piece has the space mark behind another character")
        self._found = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._found.add_word(piece, (len(piece), score))
        self._found.make_automaton()
        self._single = {piece for piece in pieces if len(piece) == 1}
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = count = self._cut(word)
        return count

    def _cut(self, word: str) -> int:
        if not self._single.issuperset(word):
            return self._cut_unknown(word)
        scores, counts = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for last, (length, score) in self._found.iter(word):
            total = scores[last + 1 - length] + score
            if total > scores[last + 1]:  # of pieces with one end the longest comes first and wins a tie
                scores[last + 1], counts[last + 1] = total, counts[last + 1 - length] + 1
        return counts[-1]

    def _cut_unknown(self, word: str) -> int:
        """The same with single unknown characters as further pieces, which come last."""
        pieces = [[] for _ in word]
        for last, (length, score) in self._found.iter(word):
            pieces[last].append((length, score, 1))
        scores, counts = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for last, char in enumerate(word):
            if char not in self._single:
                pieces[last].append((1, self._unknown, len(char.encode())))
            for length, score, tokens in pieces[last]:
                total = scores[last + 1 - length] + score
                if total > scores[last + 1]:
                    scores[last + 1], counts[last + 1] = total, counts[last + 1 - length] + tokens
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces of a whole text, whose first word gets a space mark too; an empty text has none."""
        if not text:
            return 0
        if text[0] != " " and "  " not in text and MARK not in text:
            return sum([self[MARK + word] for word in text.split(" ")])
        return sum([self[unit] for unit in _UNIT.findall(MARK + text.replace(" ", MARK))])


def read_pieces(folder: str | None = None, name: str = MODEL_FILE) -> dict[str, float]:
    """Ordinary pieces and their scores from a SentencePiece model; the folder defaults to TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


@lru_cache(maxsize=2)
def _counter(pieces: tuple) -> UnigramCounter:
    return UnigramCounter(dict(pieces))


def token_count(spark: SparkSession, text: Column, pieces: dict[str, float]) -> Column:
    """Number of tokens of each whole text; null and empty texts have 0."""
    sent = spark.sparkContext.broadcast(tuple(pieces.items()))

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(sent.value)
        for column in batches:
            yield pa.array([counter.count(x.as_py() or "") for x in column], pa.int64())

    return counted.asNondeterministic()(text)  # keeps the optimizer from computing it twice
