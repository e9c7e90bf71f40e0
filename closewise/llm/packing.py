"""Best-fit packing of documents into training sequences, under conflicts.

A sequence ("bin") of ``capacity`` holds whole documents.  No bin holds two
documents of one duplicate cluster, nor more than ``per_source`` documents of
one source, so that a model never sees copies side by side or one site only.

Documents are dealt at random to shards of about ``shard_rows``, and each shard
is packed by one task: largest document first, each into the fullest bin that
has room and no conflict.  Bins are kept in order of the room they have left
and carry bitmaps of their clusters and sources; the search goes on from the
tightest bin to its successors until one is compatible.  Only ids, lengths and
keys are moved, never texts, and a hot source or cluster spreads over all
shards.  A document longer than a bin is cut into full bins and a rest, which is
packed as any other.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 32_768
PER_SOURCE = 4
SHARD_ROWS = 10_000


class Bins:
    """Open bins in order of remaining room."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.room: list[tuple[int, int]] = []
        self.clusters: list[int] = []
        # layer k of a bin marks the sources of which it holds more than k documents
        self.sources: list[list[int]] = []
        self.last: tuple = ()

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a document into the tightest compatible bin: (bin, offset)."""
        item = length, source, cluster
        # bins up to the one that took the last such document are known to conflict or lack room
        at = bisect_left(self.room, self.last[1] if self.last and self.last[0] == item else (length, -1))
        while at < len(self.room):
            left, number = self.room[at]
            if left >= length and not (self.clusters[number] & cluster or self.sources[number][-1] & source):
                del self.room[at]
                break
            at += 1
        else:
            left, number = self.capacity, len(self.clusters)
            self.clusters.append(0)
            self.sources.append([0] * self.per_source)
        self.last = item, (left, number)
        self.clusters[number] |= cluster
        layers = self.sources[number]
        for k, layer in enumerate(layers):
            if not layer & source:
                layers[k] |= source
                break
        if left > length:
            insort(self.room, (left - length, number))
        return number, self.capacity - left


def pack_rows(rows: list[tuple], capacity: int, per_source: int) -> Iterator[tuple]:
    """(row, bin, offset in the bin, start in the document, length) of (length, source, cluster) rows.

    A null source or cluster conflicts with nothing.  An empty document takes
    no room and is placed like any other.
    """
    bins = Bins(capacity, per_source)
    bits: tuple[dict, dict] = {}, {}

    def bit(kind: int, key) -> int:
        return 0 if key is None else 1 << bits[kind].setdefault(key, len(bits[kind]))

    rests = []
    for k, (length, source, cluster) in enumerate(rows):
        start = 0
        while length - start > capacity:
            number = len(bins.clusters)
            bins.clusters.append(bit(1, cluster))
            bins.sources.append([0] * per_source)
            yield k, number, 0, start, capacity
            start += capacity
        rests.append((length - start, k, start))
    rests.sort(key=lambda r: (-r[0], str(rows[r[1]][2]), str(rows[r[1]][1]), r[1]))
    for length, k, start in rests:
        number, offset = bins.place(length, bit(0, rows[k][1]), bit(1, rows[k][2]))
        yield k, number, offset, start, length


def pack(docs: DataFrame, length: Column | None = None, doc_id: str = "doc_id", source: str = "source",
         cluster: Column | None = None, capacity: int = CAPACITY, per_source: int = PER_SOURCE,
         shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per packed piece: bin_id, offset, doc_id, start, length.

    ``length`` defaults to the UTF-8 bytes of ``text`` (the tokens of a
    byte-level model; null counts as 0), ``cluster`` to the text itself, so
    that exact copies exclude each other.
    """
    length = F.coalesce(F.octet_length("text") if length is None else length, F.lit(0)).cast("long")
    cluster = F.xxhash64("text") if cluster is None else cluster
    rows = docs.select(F.col(doc_id).alias("doc_id"), length.alias("length"), F.col(source).cast("string").alias("source"),
                       F.when(length > 0, cluster).alias("cluster"))
    shards = max(1, -(-docs.count() // shard_rows))

    def pack_shard(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        # the same rows in any order of arrival give the same bins
        table = table.sort_by([(name, "ascending") for name in ("doc_id", "length", "source", "cluster")])
        shard = TaskContext.get().partitionId() << 32
        keys = list(zip(*(table[name].to_pylist() for name in ("length", "source", "cluster")), strict=True))
        row, number, offset, start, size = zip(*pack_rows(keys, capacity, per_source), strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard | n for n in number], pa.int64()), pa.array(offset, pa.int64()),
             table["doc_id"].combine_chunks().take(pa.array(row)), pa.array(start, pa.int64()),
             pa.array(size, pa.int64())], names=["bin_id", "offset", "doc_id", "start", "length"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.repartition(shards).mapInArrow(
        pack_shard, f"bin_id bigint, offset bigint, doc_id {kind}, start bigint, length bigint")
