"""Removal of every byte that lies in a long string found elsewhere in the corpus.

A string is repeated if its ``LENGTH`` bytes also start anywhere else, in the same
text or another.  Sorting all suffixes of a corpus would show this, at the price
of one row per byte.  Instead, every string is represented by the ``GRAM`` bytes
within it that hash lowest.  Equal strings have the same such gram at the same
place, so only strings around equal grams need comparing, and consecutive starts
around one gram travel as one row ("stretch").  Then

1. stretches that occur as a whole more than once are counted by their hash;
   all their strings are repeated;
2. where different stretches meet at one gram, their suffixes are sorted by the
   polynomial hashes of their first ``LENGTH`` bytes, differences of prefix sums;
   equal neighbours are repeated if a second, independent hash agrees.

Copies are counted, not gathered.  A gram with more than ``GROUP_ROWS`` different
stretches is not sorted in one task: its string hashes are counted by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.arrow_text import chunks, mix, powers, scan, text_buffers, to_signed
from closewise.session import materialize

LENGTH = 400
GRAM = 100
GROUP_ROWS = 20_000

# Texts are read in pieces of this many string starts.
PIECE = 1 << 16
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_POWERS = tuple(powers(base, PIECE + 2048) for base in _BASES)
_INVERSES = tuple(powers(pow(base, -1, 1 << 64), PIECE + 2048) for base in _BASES)


def prefix_sums(data: np.ndarray, which: int = 0) -> np.ndarray:
    """Sums of the polynomial hash of ``data``, from which that of any part follows."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[which][:len(data)], out=total[1:])
    return total


def range_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    return mix((total[ends] - total[starts]) * _INVERSES[which][starts])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, text_of: np.ndarray, length: int, gram: int) -> tuple:
    """Runs of string starts with the same lowest gram in some joined texts.

    Returns (first start, last start, gram place, gram hash, hash of the whole stretch).
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    total = prefix_sums(data)
    place = np.arange(len(data) - gram + 1)
    hashes = range_hashes(total, place, place + gram)
    # the place in the low bits breaks ties to the left
    low = np.uint64((1 << 17) - 1)
    anchor = (_sliding_least(hashes & ~low | place.astype(np.uint64), length - gram + 1) & low).astype(np.int64)
    whole = text_of[:len(anchor)] == text_of[length - 1:]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text_of[1:len(anchor)] != text_of[:len(anchor) - 1])
                          | (whole[1:] != whole[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[whole[first]], last[whole[first]]
    anchor = anchor[first]
    shape = (anchor - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    return first, last, anchor, hashes[anchor], mix(range_hashes(total, first, last + length) + mix(shape))


def _anchors(docs: DataFrame, text: str, length: int, gram: int) -> DataFrame:
    """(text_id, first, last, gram, whole) of every stretch of every text."""

    def find(batch):
        # a longer text is alone in its chunk, so copies are cut at the same places
        for texts in chunks(batch.column(1), PIECE):
            ids = batch.column(0).slice(texts.first, len(texts))
            text_of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
            for start in range(0, len(texts.data), PIECE):
                end = start + PIECE + length - 1
                first, last, _, grams, whole = stretches(texts.data[start:end], text_of[start:end], length, gram)
                row = text_of[start + first]
                inside = start + first - texts.offsets[row]
                yield [ids.take(pa.array(row)), pa.array(inside), pa.array((last - first + inside)),
                       pa.array(to_signed(grams)), pa.array(to_signed(whole))]

    return scan(docs, ["text_id", text], find, "text_id bigint, first bigint, last bigint, gram bigint, whole bigint")


def _string_hashes(data: np.ndarray, length: int, which: int) -> np.ndarray:
    """Hash of the string at each start of a piece of text."""
    total = prefix_sums(data, which)
    start = np.arange(len(data) - length + 1)
    return range_hashes(total, start, start + length, which)


def _sorted_repeats(length: int):
    """Repeated starts among stretches that arrive in the order of their grams."""

    def runs_of(rows: list) -> pa.RecordBatch:
        hashes = [np.concatenate([_string_hashes(r[4], length, which) for r in rows]) for which in (0, 1)]
        count = np.array([len(r[4]) - length + 1 for r in rows])
        order = np.argsort(hashes[0], kind="stable")
        same = (hashes[0][order[1:]] == hashes[0][order[:-1]]) & (hashes[1][order[1:]] == hashes[1][order[:-1]])
        repeated = np.zeros(len(order), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        row = np.repeat(np.arange(len(rows)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = np.flatnonzero(repeated)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row[at]) != 0)])) if len(at) else at
        begin, end = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
        first = np.array([r[2] for r in rows])[row[begin]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r[1] for r in rows], np.int64)[row[begin]]), pa.array(first + place[begin]),
             pa.array(first + place[end] + length)], names=["text_id", "start", "end"])

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(4)]
            offsets, data = text_buffers(batch.column(4))
            for k, row in enumerate(zip(*columns, strict=True)):
                if held and row[0] != held[-1][0] and size > PIECE * 16:
                    yield runs_of(held)
                    held, size = [], 0
                if held and row[:3] == held[-1][:3]:
                    continue  # another copy of the same text
                held.append((*row, data[offsets[k]:offsets[k + 1]].copy()))
                size += int(offsets[k + 1] - offsets[k])
        if held:
            yield runs_of(held)

    return compare


def _cut_stretches(docs: DataFrame, text: str, wanted: DataFrame, length: int) -> DataFrame:
    """(gram, text_id, first, bytes) of the wanted stretches of each text."""
    by_text = wanted.groupBy("text_id").agg(F.collect_list(F.struct("gram", "first", "last")).alias("places"))
    rows = docs.select("text_id", F.col(text).alias("text")).join(by_text, "text_id")

    def cut(batch):
        offsets, data = text_buffers(batch.column(1))
        ids, places = batch.column(0).to_pylist(), batch.column(2)
        sizes = places.value_lengths().to_numpy(zero_copy_only=False)
        gram, first, last = (places.flatten().field(i) for i in range(3))
        row = np.repeat(np.arange(len(ids)), sizes)
        begin = first.to_numpy() + offsets[row]
        end = last.to_numpy() + offsets[row] + length
        raw = data.tobytes()
        yield [gram, pa.array(np.array(ids, np.int64)[row]), first, last,
               pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())]

    return scan(rows, ["text_id", "text", "places"], cut,
                "gram bigint, text_id bigint, first bigint, last bigint, bytes binary")


def _counted_repeats(stretches_: DataFrame, length: int) -> DataFrame:
    """Repeated strings of stretches too many to sort in one task, by counting hashes."""

    def hashes(batch):
        offsets, data = text_buffers(batch.column(2))
        ids, first = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for k in range(batch.num_rows):
            part = data[offsets[k]:offsets[k + 1]]
            both = [to_signed(_string_hashes(part, length, which)) for which in (0, 1)]
            n = len(both[0])
            yield [pa.array(np.full(n, ids[k])), pa.array(first[k] + np.arange(n)), pa.array(both[0]), pa.array(both[1])]

    rows = scan(stretches_, ["text_id", "first", "bytes"], hashes,
                "text_id bigint, start bigint, hash0 bigint, hash1 bigint").distinct()
    several = materialize(rows.groupBy("hash0", "hash1").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return rows.join(several, ["hash0", "hash1"]).select("text_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, text: str, length: int = LENGTH, gram: int = GRAM,
                   group_rows: int = GROUP_ROWS) -> DataFrame:
    """(text_id, start, end) of byte ranges that repeated strings cover; ranges may overlap.

    ``docs`` has ``text_id``, a hash of each text.
    """
    anchors = materialize(_anchors(docs, text, length, gram))
    place = F.struct("text_id", "first", "last")
    kinds = materialize(anchors.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")))
    copied = materialize(kinds.where("n > 1").select("gram", "whole"))
    whole = anchors.join(copied, ["gram", "whole"]).select(
        "text_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    shared = materialize(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"))
    wanted = materialize(kinds.join(shared, "gram").select("gram", "kinds", "one.*"))
    sorted_, counted = wanted.where(F.col("kinds") <= group_rows), wanted.where(F.col("kinds") > group_rows)
    apart = (_cut_stretches(docs, text, sorted_, length).repartition("gram")
             .sortWithinPartitions("gram", "text_id", "first")
             .mapInArrow(_sorted_repeats(length), "text_id bigint, start bigint, end bigint"))
    found = whole.unionByName(apart)
    if counted.limit(1).count():
        found = found.unionByName(_counted_repeats(_cut_stretches(docs, text, counted, length), length))
    return found


def remove_repeated_bytes(docs: DataFrame, text: str = "text", length: int = LENGTH, gram: int = GRAM,
                          group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` added.

    ``kept`` is the text's UTF-8 bytes without those that a repeated string
    covers; ``n_spans`` counts the removed runs.  What is repeated is judged on
    the texts as given.  A null text reads as empty; columns of the added names
    are replaced.
    """
    # the row travels as one column, so that no name of its own can clash
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
    spans = materialize(repeated_spans(rows.select("text_id", "text"), "text", length, gram, group_rows).groupBy(
        "text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(column: pa.Array, covered: pa.Array) -> pa.Array:
        offsets, data = text_buffers(column)
        sizes = covered.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        begin, end = (covered.flatten().field(i).to_numpy() for i in (0, 1))
        at = np.concatenate([[0], np.cumsum(sizes)])
        kept, removed, runs = [], np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for k in range(len(column)):
            own = data[offsets[k]:offsets[k + 1]]
            if sizes[k]:
                edges = np.zeros(len(own) + 1, np.int64)
                np.add.at(edges, begin[at[k]:at[k + 1]], 1)
                np.add.at(edges, end[at[k]:at[k + 1]], -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed[k] = gone.sum()
                runs[k] = gone[0] + np.count_nonzero(gone[1:] & ~gone[:-1])
                own = own[~gone]
            kept.append(own.tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed), pa.array(runs)],
            ["kept", "n_bytes", "n_removed", "n_spans"])

    clean = F.arrow_udf(cut, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    return rows.join(spans, "text_id", "left").select("row", clean(F.col("text"), F.col("spans")).alias("cut")).select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added], *[f"cut.{c}" for c in added])
