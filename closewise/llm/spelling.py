"""Spelling variants: rare words grouped with the common word one edit away.

Words are runs of Latin letters (A-Z, a-z and the letters from U+00C0 to U+00FF),
A-Z lower-cased.  Two words are near if one inserted, deleted or replaced code
point turns one into the other.  That is so exactly if their lengths differ by at
most one and their common prefix and common suffix together reach the longer
length minus one.

Near words share that much at one end or the other, so each is looked for only
among words with the same first half or the same last half.  Within such a
group the words form a padded matrix of code points, and whole blocks of it are
compared with each other at once, position by position.  A large group is split
into blocks of bounded size; every pair of blocks is a tile of its own, which any
task can take.  A tile returns each word's number of near words and the most
frequent of them, never pairs.

A word that is much rarer than its most frequent near word is taken for a variant
of it, and that word may itself be a variant: the root is where this ends.

Null and empty texts hold no words.  Words of any length are compared; the longer
they are, the fewer stand in a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.arrow_text import Texts, Words, chunks, find_words, scan
from closewise.session import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent as a word its form has to be.
RATIO = 5

BLOCK_WORDS = 1000
BLOCK_LETTERS = 4 << 20

_LETTER = bytes(1 if 65 <= b <= 90 or 97 <= b <= 122 else 0 for b in range(256))
# U+00C0 to U+00FF are this byte and one more in UTF-8.
_LATIN_LEAD = 0xC3


def letter_runs(texts: Texts) -> Words:
    """The maximal runs of Latin letters in ``texts``."""
    lead = np.flatnonzero(texts.data == _LATIN_LEAD)
    marked = texts.data.copy()
    marked[lead] = marked[lead + 1] = ord("a")
    return find_words(Texts(texts.first, marked, texts.offsets), _LETTER)


def run_texts(texts: Texts, runs: Words) -> pa.Array:
    """The runs as an array of strings."""
    lengths = runs.ends - runs.starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.repeat(runs.starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_string(), len(lengths),
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[inside])])


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` code points occurs in all texts."""

    def count(batch):
        for texts in chunks(batch.column(0)):
            texts = texts.lower()
            counted = pc.value_counts(run_texts(texts, letter_runs(texts)))
            words, n = counted.field(0), counted.field(1)
            long = pc.greater_equal(pc.utf8_length(words), min_length)
            yield [words.filter(long).cast(pa.string()), n.filter(long)]

    return scan(docs, [text], count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _padded(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and the words as columns of two matrices: padded at the end, and padded in front and turned round."""
    offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset).astype(np.int64)
    letters = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    forward, backward = np.zeros((2, width, len(words)), np.uint8)
    forward[place, row] = letters
    backward[lengths[row] - 1 - place, row] = letters
    return lengths, forward, backward


def _in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each column of ``a`` and each of ``b``, how many rows agree before the first that does not."""
    equal = np.ones((a.shape[1], b.shape[1]), bool)
    total = np.zeros(equal.shape, np.int32)
    for x, y in zip(a, b, strict=True):
        equal &= x[:, None] == y[None, :]
        if not equal.any():
            break
        total += equal
    return total


def near_pairs(words: pa.Array, longest: int, first: np.ndarray | None = None, by_end: bool = False) -> tuple:
    """Index pairs of near words, the longer of which has ``longest`` letters.

    ``words`` is a binary array of Latin-1 codes.  With ``first``, a mask, pairs
    are sought between the marked words and the others, else among all.
    ``by_end`` leaves out pairs that also share their first half.
    """
    lengths, forward, backward = _padded(words, longest)
    every = np.arange(len(words))
    a, b = (every, every) if first is None else (every[first], every[~first])
    prefix = _in_common(forward[:, a], forward[:, b])
    near = prefix + _in_common(backward[:, a], backward[:, b]) >= longest - 1
    near &= np.maximum(lengths[a][:, None], lengths[b][None, :]) == longest
    if by_end:
        near &= prefix < longest // 2
    if first is None:
        near = np.triu(near, 1)
    left, right = np.nonzero(near)
    return a[left], b[right]


def _tile(rows: pa.Table) -> pa.RecordBatch:
    """How many near words each word of a tile has there, and the most frequent of them."""
    words, n = rows["word"].combine_chunks(), rows["n"].to_numpy()
    sides = rows["first"]
    first = None if sides[0].as_py() is None else sides.to_numpy()
    a, b = near_pairs(words, rows["longest"][0].as_py(), first, rows["by_end"][0].as_py())
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    # rows come in the order of words, so of equally frequent ones the first wins
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    found, best, count = np.unique(a, return_index=True, return_counts=True)
    best = b[best]
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(found)), pa.array(count, pa.int64()), pa.array(n[best]), words.take(pa.array(best))],
        names=["word", "near", "other_n", "other"])


def _compare(batches):
    """Tiles of a partition, whose rows come in the order of tiles, then words."""
    rest = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rest = new if rest is None else pa.concat_tables([rest, new])
        ends = pc.run_end_encode(rest["tile"].combine_chunks()).run_ends.to_pylist()
        for begin, end in zip([0, *ends], ends[:-1], strict=False):
            yield _tile(rest.slice(begin, end - begin))
        rest = rest.slice(ends[-2] if len(ends) > 1 else 0)
    if rest is not None and len(rest):
        yield _tile(rest)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, other, other_n) for each row of ``words`` (word, n) that has near words: the most frequent one."""
    size = F.length("word")

    def half(longest, by_end: bool):
        part = F.right if by_end else F.left
        return F.struct(longest.alias("longest"), F.lit(by_end).alias("by_end"),
                        part(F.col("word"), F.floor(longest / 2).cast("int")).alias("half"))

    halves = F.array(*[half(size + more, by_end) for more in (0, 1) for by_end in (False, True)])
    keyed = materialize(words.select(F.encode("word", "ISO-8859-1").alias("word"), "n", F.explode(halves).alias("key"))
                        .select("word", "n", "key.*"))
    key = ["longest", "by_end", "half"]
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_LETTERS) / F.col("longest"))))
    groups = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    groups = materialize(groups.select(*key, F.ceil(F.col("size") / block).alias("parts")))
    placed = keyed.join(groups, key).withColumn("part", F.pmod(F.xxhash64("word"), "parts")).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    low, high = F.least("part", "with"), F.greatest("part", "with")
    tiles = placed.select(F.concat_ws(" ", *key, low, high).alias("tile"), "longest", "by_end",
                          F.when(low != high, F.col("part") == low).alias("first"), "word", "n")
    found = tiles.repartition("tile").sortWithinPartitions("tile", "word").mapInArrow(
        _compare, "word binary, near bigint, other_n bigint, other binary")
    best = F.min(F.struct(-F.col("other_n"), F.col("other"), F.col("other_n")))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return found.select(F.decode("word", "ISO-8859-1").alias("word"), "n_near",
                        F.decode("best.other", "ISO-8859-1").alias("other"), "best.other_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where the chain of forms that begins at each word ends.

    Each round doubles the steps taken.  A form is always more frequent than
    its word, so there are no cycles.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(now.join(further, "root", "left"))
        now = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return now


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """One row per word that occurs ``min_count`` times or more: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (of equal ones the smallest) if it
    occurs at least ``ratio`` times as often as the word, else null.
    """
    words = materialize(word_counts(docs, text, min_length).where(F.col("n") >= min_count))
    found = words.join(near_words(words), "word", "left").withColumn(
        "is_variant", F.coalesce(F.col("other_n") >= ratio * F.col("n"), F.lit(False)))
    found = materialize(found.select(
        "word", F.when(F.col("is_variant"), F.col("other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_variant"), F.col("other_n")).alias("form_n")))
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
