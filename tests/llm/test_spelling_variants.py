"""Spelling variants against a comparison of all words.  All texts are made up."""

import random
import re
from collections import Counter

import pytest

from pricewise.llm.spelling_variants import index_keys, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[same + (len(short) == len(long)):] == long[same + 1:]


def all_words(texts, min_length, ratio):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(run.translate(lower) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= 2}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}
    result = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        result[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return result


@pytest.mark.parametrize("least_frequent", [3, 100])
def test_variants_match_all_pairs(spark, least_frequent):
    rng, words = random.Random(3), []
    for _ in range(60):
        base = "".join(rng.choices("abÉéÿß", k=rng.randrange(4, 14)))
        for edits in range(4):
            words += [base] * rng.choice([1, 2, 3, 40]) if edits < 3 else []
            at = rng.randrange(len(base))
            base = base[:at] + rng.choice(["", "a", "É", base[at] + "b"]) + base[at + 1:]
    rng.shuffle(words)
    texts = [rng.choice([" ", "1", "\n"]).join(words[i::40]) for i in range(40)]
    texts += [None, "", " ", "x" * 7000, "x" * 7000, "x" * 6999 + " " + "x" * 6999, "ABBA ABBA abba"]
    documents = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], SCHEMA)
    got = spelling_variants(documents, min_length=4, ratio=4, least_frequent=least_frequent).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == all_words(texts, 4, 4) and len(got) > 50


def test_words_one_edit_apart_share_a_key():
    rng = random.Random(4)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randrange(2, 12)))
        at = rng.randrange(len(word) + 1)
        other = word[:at] + rng.choice(["", "a", "b"]) + word[at + rng.randrange(2):]
        frequent = {"".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(60)}
        if one_edit_apart(word, other):
            assert set(index_keys(word, frequent)) & set(index_keys(other, frequent))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
