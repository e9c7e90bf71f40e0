"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model that completes code or prose inside a text learns it from examples that
show what stands before and after a gap, then what fills it.  Cuts fall between
tokens only: a run of ASCII letters is one token, any other code point is one.

The places where a text may be cut form a compressed set in the style of Roaring
bitmaps.  Positions are split by their upper bits into containers, each kept in
the smallest of three forms: a sorted array, a bitmap or runs.  Cumulative
cardinalities lead to the container that holds the k-th place, and a select
within it gives the position.

Which texts are cut, where, and in which order follows from a digest of a seed
and the document's id, so reruns and lost executors give the same examples.
Null texts count as empty; an empty text has no tokens and stays plain, as does
one that contains a mark.  A null id is digested as an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.llm.arrow_text import Texts, chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

CONTAINER_BITS = 16
BITMAP_BYTES = (1 << CONTAINER_BITS) // 8


@dataclass(frozen=True)
class ArrayContainer:
    """Few positions, in order."""

    values: np.ndarray

    def select(self, k: int) -> int:
        return int(self.values[k])


@dataclass(frozen=True)
class BitmapContainer:
    """A bit for each position, with the number of bits set before each 64."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "BitmapContainer":
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[values] = 1
        words = np.packbits(bits).reshape(-1, 8)
        return cls(words, np.concatenate([[0], np.cumsum(np.bitwise_count(words).sum(axis=1, dtype=np.int64))]))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        return 64 * word + int(np.flatnonzero(np.unpackbits(self.words[word]))[k - self.before[word]])


@dataclass(frozen=True)
class RunContainer:
    """Stretches of consecutive positions, with the number of positions before each."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run] + k - self.before[run])


def container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form for ascending positions below 2^16."""
    runs = np.concatenate([[0], np.flatnonzero(np.diff(values) != 1) + 1])
    if 4 * len(runs) < min(2 * len(values), BITMAP_BYTES):
        return RunContainer(values[runs], runs)
    return ArrayContainer(values.astype(np.uint16)) if 2 * len(values) <= BITMAP_BYTES else BitmapContainer.of(values)


class BoundarySet:
    """An immutable set of ascending positions that answers "which is the k-th?"."""

    def __init__(self, positions: np.ndarray):
        high = positions >> CONTAINER_BITS
        begins = np.concatenate([[0], np.flatnonzero(np.diff(high)) + 1])
        self.before = np.append(begins, len(positions))
        self.bases = high[begins] << CONTAINER_BITS
        self.containers = [container(positions[a:b] - base)
                           for a, b, base in zip(begins, self.before[1:], self.bases, strict=True)]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """Position number ``k``, from 0."""
        part = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.bases[part]) + self.containers[part].select(k - int(self.before[part]))


_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])


def boundaries(texts: Texts) -> list[BoundarySet]:
    """For each text the code-point positions between its tokens, both ends included."""
    first_bytes = np.flatnonzero((texts.data & 0xC0) != 0x80)
    letter = _LETTER[texts.data[first_bytes]]
    at = np.searchsorted(first_bytes, texts.offsets)
    splits = np.ones(len(letter) + 1, bool)
    splits[1:-1] = ~(letter[1:] & letter[:-1])
    splits[at] = True
    return [BoundarySet(np.flatnonzero(splits[a:b + 1])) for a, b in zip(at[:-1], at[1:], strict=True)]


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of tokens, and the two cuts that the numbers ``first`` and ``second`` choose."""
    rows = []
    for texts in chunks(text):
        for row, places in enumerate(boundaries(texts), texts.first):
            cuts = sorted((first[row].as_py() % len(places), second[row].as_py() % len(places)))
            rows.append((len(places) - 1, places.select(cuts[0]), places.select(cuts[1])))
    n, low, high = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(n), pa.array(low), pa.array(high)], names=["n", "low", "high"])


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
                   out: str = "example") -> DataFrame:
    """``docs`` with the struct ``out``: text, form, n (tokens), prefix_chars and middle_chars.

    ``form`` is "plain" for a text left as it is, "psm" for prefix, suffix,
    middle, and "spm" for suffix, prefix, middle; the lengths are code points,
    null if plain.  A column named ``out`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)

    def number(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")

    body = F.coalesce(F.col(text), F.lit(""))
    cut = F.arrow_udf(_cuts, "n bigint, low bigint, high bigint")(body, number(0), number(1))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(body, F.lit(mark))
    plain = (body == "") | marked | (number(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = docs.withColumn(out, F.struct(body.alias("body"), form.alias("form"), cut.alias("cut")))
    body, form, low, high = (F.col(f"{out}.{name}") for name in ("body", "form", "cut.low", "cut.high"))
    low, high = low.cast("int"), high.cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(body, F.lit(1), low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(body, high + 1, F.length(body)))
    middle = F.concat(F.lit(MIDDLE), F.substring(body, low + 1, high - low))
    made = (F.when(form == "plain", body).when(form == "spm", F.concat(suffix, prefix, middle))
            .otherwise(F.concat(prefix, suffix, middle)))
    return cuts.withColumn(out, F.struct(
        made.alias("text"), form.alias("form"), F.col(f"{out}.cut.n").alias("n"),
        F.when(form != "plain", low.cast("long")).alias("prefix_chars"),
        F.when(form != "plain", (high - low).cast("long")).alias("middle_chars")))


def restore(example: Column, form: Column) -> Column:
    """The text that an example was made of."""
    suffix_first = f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)"
    prefix_first = f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)"
    return (F.when(form == "spm", F.regexp_replace(example, suffix_first, "$2$3$1"))
            .when(form == "psm", F.regexp_replace(example, prefix_first, "$1$3$2")).otherwise(example))
