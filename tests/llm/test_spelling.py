"""Spelling variants against an edit-distance table over every pair of words."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closewise.llm import spelling
from tests.llm.texts import lower, odd_rows, table


def one_edit(a: str, b: str) -> bool:
    """Whether the edit distance is one, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1] == 1


def expected(texts, min_length=6, min_count=5, ratio=5):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def edited(r, word):
    k = r.randrange(len(word))
    return r.choice([word[:k] + word[k + 1:], word[:k] + r.choice("abé÷") + word[k:], word[:k] + r.choice("abÿ") + word[k + 1:]])


def words(seed):
    """Texts in which words have variants, and those have rarer variants."""
    r = random.Random(seed)
    out = []
    for _ in range(12):
        word, n = "".join(r.choice("abcé") for _ in range(r.randint(6, 9))), 700
        while n > 4:
            out += [word] * n
            out += [edited(r, word)] * (n // 20)
            word, n = edited(r, word), n // r.choice([3, 5, 6])
    r.shuffle(out)
    return [" ".join(out[k:k + 90]) for k in range(0, len(out), 90)]


@pytest.mark.parametrize("block", [1000, 3])
def test_variants_equal_every_pair_compared(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    texts = words(block) + [t for _, t in odd_rows()] + ["x" * 20_000 + " " + "x" * 19_999] * 5 + ["Straße, straße; STRAßE?"] * 3
    found = spelling.spelling_variants(table(spark, [(i, t) for i, t in enumerate(texts)], "n word"))
    want = expected([t for t in texts if len(t or "") < 20_000])
    rows = {tuple(x) for x in found.collect()}
    assert {x for x in rows if len(x[0]) < 1000} == want
    assert {(len(x[0]), x[4]) for x in rows if len(x[0]) > 1000} == {(20_000, 1), (19_999, 1)}
    assert any(x[1] and x[2] != x[1] for x in want), "no chain of variants in the made-up words"


def test_no_words(spark):
    assert spelling.spelling_variants(table(spark, [(1, None), (2, ""), (3, "一二三四五六 123")])).count() == 0
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def test_near_pairs_between_two_blocks():
    codes = pa.array([b"abcdef", b"abcdeg", b"abcde", b"xbcdef"], pa.binary())
    every = set(zip(*(x.tolist() for x in spelling.near_pairs(codes, 6)), strict=True))
    assert every == {(0, 1), (0, 2), (0, 3), (1, 2)}
    between = spelling.near_pairs(codes, 6, np.array([True, True, False, False]))
    assert set(zip(*(x.tolist() for x in between), strict=True)) == {(0, 2), (0, 3), (1, 2)}
