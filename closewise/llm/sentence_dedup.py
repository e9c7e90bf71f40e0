"""Removal of passages that other documents already hold, by runs of sentences.

From every sentence on, and up to every sentence, a run of consecutive sentences
is hashed: as few as it takes to reach ``min_words`` words.  Together these runs
cover every repeated passage of that length from its first sentence to its last.
A run that stands in several places is kept where it comes first (by document
id, then position); elsewhere its sentences are removed.  Short sentences may
well repeat by chance, ``min_words`` words in a row do not.

Sentences end at a full stop, question or exclamation mark before white space,
or at a line's end, and are compared by their words alone (ASCII letters,
digits and non-ASCII characters, A-Z lower-cased).  Counting is a plain
aggregation by hash, so a passage found in a third of all documents costs one
row per task.  Rows with the same id and text count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.arrow_text import (ALPHANUMERIC, Texts, chunks, find_words, hash_ranges, mix, scan, to_signed)
from closewise.session import materialize

MIN_WORDS = 25

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Runs are compared by two hashes, 128 bits in all.
_SALTS = (np.uint64(0), np.uint64(0xD6E8FEB86659FD93))


def sentences(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, two hashes, words, sentences before each text) of all sentences with words.

    A sentence runs to the first byte of the next one, white space included.
    """
    lower = texts.lower()
    words = find_words(lower, ALPHANUMERIC)
    hashes = hash_ranges(lower.data, words.starts, words.ends)
    data = texts.data
    space = (data == 32) | ((data >= 9) & (data <= 13))
    mark = (data == 46) | (data == 33) | (data == 63)
    stop = data == 10
    stop[:-1] |= mark[:-1] & space[1:]
    # the first word after each stop, and each text's first word, begin a sentence
    begin = np.unique(np.concatenate([np.searchsorted(words.starts, np.flatnonzero(stop)), words.rows[:-1]]))
    begin = begin[begin < len(words.starts)]
    if not len(begin):
        none = np.zeros(0, np.int64)
        return none, np.zeros((2, 0), np.uint64), none, np.zeros(len(texts) + 1, np.int64)
    size = np.diff(np.append(begin, len(words.starts)))
    place = np.arange(len(hashes)) - np.repeat(begin, size)
    place = place.astype(np.uint64) * _BASE
    total = np.stack([np.add.reduceat(mix((hashes ^ salt) + place), begin) for salt in _SALTS])
    return words.starts[begin], mix(total), size, np.searchsorted(begin, words.rows)


def find_runs(size: np.ndarray, rows: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(first sentence, end) of the shortest runs that begin at a sentence, then of those that end with one.

    A run that is both is listed once.
    """
    words = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(len(size))
    ends = np.searchsorted(words, words[:-1] + min_words)
    begins = np.searchsorted(words, words[1:] - min_words, "right") - 1
    low, high = np.repeat(rows[:-1], np.diff(rows)), np.repeat(rows[1:], np.diff(rows))
    onward = np.flatnonzero(ends <= high)
    back = np.flatnonzero((begins >= low) & (ends[begins] != at + 1))
    return np.concatenate([onward, begins[back]]), np.concatenate([ends[onward], back + 1])


def _runs(texts: Texts, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first sentence in it, end, two hashes) of every run of sentences."""
    _, hashes, size, rows = sentences(texts)
    begin, end = find_runs(size, rows, min_words)
    run, length = np.zeros((2, len(begin)), np.uint64), end - begin
    for k in range(int(length.max(initial=0))):
        on = np.flatnonzero(length > k)
        run[:, on] = run[:, on] * _BASE + hashes[:, begin[on] + k]
    text = np.repeat(np.arange(len(texts)), np.diff(rows))[begin]
    return text, begin - rows[text], end - rows[text], mix(run)


def repeated_runs(docs: DataFrame, doc_id: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, digest, spans): the runs that came before elsewhere.

    A span is its first sentence's number times 2^32, plus the number after its last.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def find(batch):
        for texts in chunks(batch.column(1)):
            row, begin, end, run = _runs(texts, min_words)
            at = pa.array(row + texts.first)
            yield [pa.array(to_signed(run[0])), pa.array(to_signed(run[1])), batch.column(0).take(at), batch.column(2).take(at),
                   pa.array(begin << 32 | end)]

    runs = scan(docs, [doc_id, text, F.xxhash64(text).alias("digest")], find,
                f"run bigint, run_too bigint, doc {kind}, digest bigint, span bigint")
    place, key = F.struct("doc", "digest", "span"), ["run", "run_too"]
    # stored, so that the join can split a run that very many documents hold
    first = materialize(runs.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        ~F.col("first").eqNullSafe(F.col("last"))).select(*key, "first"))
    later = runs.join(first, key).where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc", "digest").agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated passages, and with ``n_sentences`` and ``n_removed``.

    Null and empty texts stay as they are, with 0 sentences.
    """
    repeated = repeated_runs(docs, doc_id, text, min_words).withColumnsRenamed({"doc": "in_doc", "digest": "in_text"})
    # the row travels as one column, so that no name of its own can clash
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    joined = rows.join(repeated, F.col("doc").eqNullSafe(F.col("in_doc")) & (F.xxhash64("text") == F.col("in_text")),
                       "left")

    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        out, total, removed = [], [], []
        for texts in chunks(column):
            begin, _, _, rows = sentences(texts)
            for row in range(len(texts)):
                number, covered = texts.first + row, spans[texts.first + row].as_py()
                n = int(rows[row + 1] - rows[row])
                total.append(n)
                if not covered:
                    out.append(column[number].as_py())
                    removed.append(0)
                    continue
                gone = np.zeros(n, bool)
                for span in covered:
                    gone[span >> 32:span & 0xFFFFFFFF] = True
                low, high = int(texts.offsets[row]), int(texts.offsets[row + 1])
                edges = [*begin[rows[row]:rows[row + 1]].tolist(), high]
                kept = [texts.data[low:edges[0]].tobytes()]
                kept += [texts.data[a:b].tobytes() for a, b, g in zip(edges[:-1], edges[1:], gone, strict=True) if not g]
                out.append(b"".join(kept).decode())
                removed.append(int(gone.sum()))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["text", "n_sentences", "n_removed"])

    clean = F.arrow_udf(cut, "text string, n_sentences bigint, n_removed bigint")
    cleaned = joined.select("row", clean(F.col("text"), F.col("spans")).alias("clean")).select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("n_sentences", "n_removed", text)],
        F.col("clean.text").alias(text), "clean.n_sentences", "clean.n_removed")
    order = [c for c in docs.columns if c not in ("n_sentences", "n_removed")]
    return cleaned.select(*order, "n_sentences", "n_removed")
