"""Near-duplicate vectors through a pivot-permutation index.

A few vectors serve as reference points ("pivots").  Each vector is described
by its nearest pivots in order, and stands in the inverted list of each of
them.  Vectors with high cosine see the same pivots nearby, so pairs that share
any of them are retrieved from the lists and verified by their cosine in double
precision.  Pivots lie further apart than links reach (see ``spread_apart``).  A
large group of near copies thus has one pivot, which all its members share; were
there many, each member would have others nearest, and links between them would
be missed.

Equal vectors are one from the start and count by their number.  Long lists are
compared in blocks, so no task holds a whole list, and a block returns each
vector's number of links and a spanning forest, never all pairs.  The number of
pivots grows with the square root of the table (up to ``MAX_PIVOTS``), which keeps
the lists short.  Every vector is indexed.

Null vectors and those with null, infinite or only zero components link with
nothing.  A shorter vector is read as ending in zeros.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.components import connected_components
from closewise.session import materialize

MIN_COSINE = 0.95
NEAREST = 8
MAX_PIVOTS = 8192
BLOCK = 2000


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit rows of a list column, padded with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = column.flatten().to_numpy(zero_copy_only=False)
    # scaled first, so that squares neither overflow nor vanish
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def spread_apart(unit: np.ndarray, count: int, min_cosine: float) -> np.ndarray:
    """Up to ``count`` of the unit rows, chosen in order, so that any two lie well apart.

    They keep twice the angle of ``min_cosine``.  Where all vectors point in a
    similar direction, that leaves too few; then the distance is reduced, at most
    to the angle itself, until half of ``count`` are found.
    """
    first = None
    for distance in (2, 1.5, 1.25, 1):
        limit = math.cos(min(math.pi, distance * math.acos(min_cosine)))
        free, chosen = np.ones(len(unit), bool), []
        while len(chosen) < count and free.any():
            chosen.append(int(free.argmax()))
            free &= unit @ unit[chosen[-1]] < limit
            free[chosen[-1]] = False
        if 2 * len(chosen) >= min(count, len(unit)):
            return unit[chosen]
        first = first or chosen
    return unit[first]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of ``n`` nodes reaches over the links a-b."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if np.array_equal(label, before):
            return label


def _index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(pivot, id, copies, vector, near): each vector once in the list of every pivot near it."""
    width, nearest = pivots.shape[1], min(NEAREST, len(pivots))

    def describe(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                order = np.argsort(-(_matrix(part.column(2), width) @ pivots.T), axis=1, kind="stable")[:, :nearest]
                near = np.repeat(np.arange(part.num_rows), nearest)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(order.ravel().astype(np.int32)), nearest).cast(
                    pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(order.ravel().astype(np.int32)), *[part.column(i).take(pa.array(near)) for i in range(3)],
                     lists.take(pa.array(near))], names=["pivot", "id", "copies", "vector", "near"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "copies", "vector").mapInArrow(
        describe, f"pivot int, id bigint, copies bigint, vector {kind}, near array<int>")


def _compare(width: int, min_cosine: float):
    """Links of one block, or between two blocks, of a pivot's list."""

    def compare(table: pa.Table) -> pa.Table:
        pivot, low_part, high_part = (table[name][0].as_py() for name in ("pivot", "low", "high"))
        # a pair stands in the list of every pivot it shares; the first of them reports it
        near = np.vstack(table["near"].to_numpy())
        earlier = near < pivot
        # so vectors that have the commonest earlier pivot need no comparison with each other, and go last
        done = (near == np.bincount(near[earlier]).argmax()).any(axis=1) if earlier.any() else np.zeros(len(near), bool)
        order = np.lexsort((done, table["part"].to_numpy()))
        table, near, earlier, done = table.take(pa.array(order)), near[order], earlier[order], done[order]
        ids, copies, part = (table[name].to_numpy() for name in ("id", "copies", "part"))
        unit, some_earlier = _matrix(table["vector"], width), earlier.any(axis=1)
        n, split = len(ids), int(np.searchsorted(part, low_part, "right"))
        new, new_beyond = int((~done[:split]).sum()), int((~done[split:]).sum())
        links, found = np.zeros(n, np.int64), []
        for start in range(0, split if low_part < high_part else new, 256):
            end = min(start + 256, split)
            first = split if low_part < high_part else start
            last = n if start < new else split + new_beyond
            a, b = np.nonzero(unit[start:end] @ unit[first:last].T >= min_cosine)
            a, b = a + start, b + first
            a, b = a[a < b], b[a < b]
            both = np.flatnonzero(some_earlier[a] & some_earlier[b])
            shared = (near[a[both]][:, :, None] == near[b[both]][:, None, :]) & earlier[a[both]][:, :, None]
            reports = np.ones(len(a), bool)
            reports[both] = ~shared.any(axis=(1, 2))
            a, b = a[reports], b[reports]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            found.append((a, b))
        a, b = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
        label = _forest(a, b, n)
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "other": ids[label[some]], "links": links[some]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: how many others it links to, its group's least id, and whether it is that one."""
    value = F.col("vector")
    usable = (F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)), F.lit(False))
              & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col(vec_id).cast("long").alias("row_id"), F.col(vector).alias("vector"))
    distinct = materialize(rows.where(usable & F.col("row_id").isNotNull()).groupBy("vector").agg(
        F.min("row_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    n, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    wanted = min(MAX_PIVOTS, max(1, round(4 * math.sqrt(n))))
    # twice as many are drawn, since those close to another are passed over
    sample = distinct.orderBy(F.xxhash64("vector"), "id").limit(2 * wanted).select("vector").toArrow()["vector"]
    pivots = spread_apart(_matrix(sample, width), wanted, min_cosine) if len(sample) else np.ones((1, width))
    index = _index(distinct, pivots)
    lists = materialize(index)
    sizes = lists.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    blocks = (lists.join(sizes, "pivot").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    links = materialize(blocks.groupBy("pivot", "low", "high").applyInArrow(
        _compare(width, min_cosine), "id bigint, other bigint, links bigint"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "row_id")
    return rows.join(found, "vector", "left").select(
        F.col("row_id").alias(vec_id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("row_id") == component, F.lit(True)).alias("kept"))
