"""Near-duplicate groups by SuperMinHash signatures, confirmed on whole shingle sets.

A document's set is its distinct runs of ``shingle`` words.  Every shingle
throws one ball a round into the signature, following a permutation of its
own, so a signature fills in few rounds and varies less than one of
independent hashes; it stops as soon as every place is taken.  Documents that
agree in all places of a band are candidates.

Documents with equal sets are one from the start.  In each bucket of candidates
the others are then compared with its most central member, the one whose
bands are shared most.  Buckets that still hold more than one group are
compared in full, in blocks, so no link among candidates is lost; of links
that join the same groups only one is kept.  All comparisons use the whole
sets.  No task ever holds a whole bucket or group.

With 42 bands of 6 places, a pair at a similarity of 0.8 is missed once in
300,000 times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.arrow_text import (NOT_SPACE, Texts, chunks, find_words, hash_ranges, mix, scan, to_signed,
                                      whole_windows, window_hashes)
from closewise.llm.components import connected_components
from closewise.session import materialize

SHINGLE = 5
SIMILARITY = 80  # percent
PLACES = 256
BAND = 6
BLOCK = 1000

# A shingle is known by 50 bits of its hash, with the text's number in a chunk above them.
_BITS = np.uint64(14)
_LOW = np.uint64((1 << 50) - 1)


def shingle_sets(texts: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingles of all texts, where those of each text begin), ascending within a text.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    texts = texts.lower()
    words = find_words(texts, NOT_SPACE)
    hashes = hash_ranges(texts.data, words.starts, words.ends)
    at = np.flatnonzero(whole_windows(words, shingle))
    found, row = window_hashes(hashes, shingle)[at], np.searchsorted(words.rows, at, "right") - 1
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < shingle))
    whole = [window_hashes(hashes[words.rows[r]:words.rows[r + 1]], int(words.counts()[r]))[0] for r in short]
    found = np.concatenate([found, np.array(whole, np.uint64)])
    row = np.concatenate([row, short]).astype(np.uint64)
    keys = np.sort(row << np.uint64(50) | found >> _BITS)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & _LOW, np.searchsorted(keys >> np.uint64(50), np.arange(len(texts) + 1, dtype=np.uint64))


def signatures(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures (``PLACES`` numbers) of the non-empty sets ``rows[i]:rows[i + 1]``."""
    count = len(rows) - 1
    out = np.full(count * PLACES, np.iinfo(np.uint64).max, np.uint64)
    seeds = mix(shingles)
    stride, offset = seeds >> np.uint64(40) | np.uint64(1), seeds & np.uint64(PLACES - 1)
    base = np.repeat(np.arange(count, dtype=np.int64) * PLACES, np.diff(rows))
    active = np.arange(len(seeds))
    step = 0
    while len(active):
        # in round k each shingle takes place k of its own permutation, with a value from k to k + 1
        for k in range(step, min(PLACES, max(1, 2 * step))):
            place = (stride[active] * np.uint64(k) + offset[active]) & np.uint64(PLACES - 1)
            value = mix(seeds[active] + np.uint64(k)) >> np.uint64(8) | np.uint64(k << 56)
            np.minimum.at(out, base[active] + place.astype(np.int64), value)
        step = max(1, 2 * step)
        if step >= PLACES:
            break
        open_ = (out.reshape(count, PLACES) == np.iinfo(np.uint64).max).any(axis=1)
        active = active[open_[base[active] // PLACES]]
    return out.reshape(count, PLACES)


def _bands(signature: np.ndarray) -> np.ndarray:
    bands = PLACES // BAND
    out = np.arange(1, bands + 1, dtype=np.uint64) * np.ones((len(signature), 1), np.uint64)
    for k in range(BAND):
        out = mix(out + signature[:, k:bands * BAND:BAND])
    return out


def _describe(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """Set size, a 128-bit digest of the set, and band keys of every document; null for an empty set."""

    def describe(batch):
        for texts in chunks(batch.column(1)):
            shingles, rows = shingle_sets(texts, shingle)
            size = np.diff(rows)
            full = np.flatnonzero(size)
            begin = np.append(rows[full], len(shingles))
            keys = to_signed(_bands(signatures(shingles, begin)))
            digest = np.zeros((2, len(size)), np.uint64)
            if len(full):
                digest[0, full] = np.add.reduceat(mix(shingles), begin[:-1])
                digest[1, full] = np.add.reduceat(mix(shingles ^ _LOW), begin[:-1])
            empty = pa.array(size == 0)
            place = np.concatenate([[0], np.cumsum(size > 0)]) * keys.shape[1]
            yield [batch.column(0).slice(texts.first, len(texts)), pa.array(size, pa.int64()),
                   pa.array(to_signed(digest[0]), mask=size == 0), pa.array(to_signed(digest[1]), mask=size == 0),
                   pa.ListArray.from_arrays(pa.array(place, pa.int32()), pa.array(keys.ravel()))]

    return scan(docs, [F.col(doc_id).cast("long"), text], describe,
                "doc bigint, n_shingles bigint, set0 bigint, set1 bigint, bands array<bigint>")


def _linked(texts: DataFrame, blocks: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Edges (a, b) between groups whose members are similar, found within blocks.

    ``blocks`` has (block, doc, member_of, leads): in each block, the rows that
    lead are compared with all others.  Texts stream by in the order of blocks;
    only the sets of the leading rows are held.
    """
    rows = blocks.join(texts, "doc").repartition("block").sortWithinPartitions("block", F.desc("leads"))

    def compare(batches):
        now, leads = None, []
        for batch in batches:
            block, group, lead = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            edges = set()
            for part in chunks(batch.column(3)):
                shingles, at = shingle_sets(part, shingle)
                low, high = part.first, part.first + len(part)
                cuts = np.flatnonzero((np.diff(block[low:high]) != 0) | (np.diff(lead[low:high].astype(int)) != 0)) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), high - low], strict=True):
                    if block[low + a] != now:
                        now, leads = block[low + a], []
                    own, groups = shingles[at[a]:at[b]], group[low + a:low + b]
                    sizes = np.diff(at[a:b + 1])
                    if lead[low + a]:
                        new = [(groups[i], shingles[at[a + i]:at[a + i + 1]]) for i in range(b - a)]
                        leads += new
                    if not len(own) or not leads:
                        continue
                    known, back = np.unique(own, return_inverse=True)
                    begin = np.minimum(at[a:b] - at[a], len(own) - 1)
                    for leader, wanted in leads:
                        mark = np.zeros(len(known) + 1, np.int64)
                        place = np.searchsorted(known, wanted)
                        mark[place[known[np.minimum(place, len(known) - 1)] == wanted]] = 1
                        shared = np.where(sizes > 0, np.add.reduceat(mark[back], begin), 0)
                        similar = (shared > 0) & (100 * shared >= similarity * (sizes + len(wanted) - shared))
                        edges.update((leader, other) for other in np.unique(groups[similar]).tolist() if other != leader)
            if edges:
                a, b = zip(*edges, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.select("block", "member_of", "leads", "text").mapInArrow(compare, "a bigint, b bigint")


def _candidates(groups: DataFrame) -> DataFrame:
    """(bucket, doc, weight) of buckets with several documents; the weight is the sum of a document's bucket sizes."""
    rows = groups.select("doc", F.explode("bands").alias("bucket"))
    # stored, so that the join can split a bucket that very many documents share
    shared = materialize(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    rows = materialize(rows.join(shared, "bucket"))
    return materialize(rows.join(rows.groupBy("doc").agg(F.sum("n").alias("weight")), "doc"))


def _with_centre(candidates: DataFrame, texts: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Edges between the members of each bucket and its most central one."""
    centre = candidates.groupBy("bucket").agg(F.max(F.struct("weight", "doc"))["doc"].alias("centre"))
    pairs = candidates.join(centre, "bucket").where("doc <> centre").select("doc", "centre").distinct()
    parts = pairs.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    block = F.xxhash64("centre", "part")
    members = pairs.join(parts, "centre").withColumn("part", F.pmod(F.xxhash64("doc"), "parts")).select(
        block.alias("block"), "doc", F.col("doc").alias("member_of"), F.lit(False).alias("leads"))
    leads = parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        block.alias("block"), F.col("centre").alias("doc"), F.col("centre").alias("member_of"), F.lit(True).alias("leads"))
    return _linked(texts, members.unionByName(leads), shingle, similarity)


def _between_groups(candidates: DataFrame, found: DataFrame, texts: DataFrame, shingle: int,
                    similarity: int) -> DataFrame:
    """Edges between documents of different groups that share a bucket without its centre linking them."""
    members = candidates.join(found.withColumnRenamed("id", "doc"), "doc", "left").withColumn(
        "member_of", F.coalesce("component", "doc"))
    mixed = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("member_of").alias("least"), F.max("member_of").alias("most"),
        F.max(F.struct("weight", "doc", "member_of"))["member_of"].alias("main"),
        F.bit_xor(F.xxhash64("doc")).alias("who")).where("n > 2 and least < most")
    # the same documents often meet in several buckets; one of those will do
    mixed = mixed.groupBy("who", "n", "main").agg(F.min("bucket").alias("bucket"))
    rows = members.select("bucket", "doc", "member_of").join(mixed, "bucket").withColumn(
        "leads", F.col("member_of") != F.col("main"))
    rows = materialize(rows.select("bucket", "doc", "member_of", "leads", "n"))
    leads = materialize(rows.where("leads").groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("lead_parts")))
    rows = rows.join(leads, "bucket").withColumn("parts", F.ceil(F.col("n") / BLOCK))

    def spread(own: str, others: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        mine = F.pmod(F.xxhash64("doc"), own)
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))
        return rows.withColumn("mine", mine).withColumn("other", other)

    followers = spread("parts", "lead_parts").select(
        F.xxhash64("bucket", "mine", "other").alias("block"), "doc", "member_of", F.lit(False).alias("leads"))
    leaders = spread("lead_parts", "parts").where("leads").select(
        F.xxhash64("bucket", "other", "mine").alias("block"), "doc", "member_of", "leads")
    return _linked(texts, followers.unionByName(leaders), shingle, similarity)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: its set size, the least id it is linked to by any chain, and whether it is that one.

    Documents are linked if their sets share ``similarity`` percent or more of
    their union.  Null and empty texts have no set and link with nothing; a
    document with a null id is always kept.  Ids are integers; rows with the
    same id count as one document.
    """
    described = materialize(_describe(docs, doc_id, text, shingle))
    sets = described.where("doc is not null and set0 is not null").groupBy("set0", "set1").agg(
        F.min_by("bands", "doc").alias("bands"), F.min("doc").alias("doc"))
    sets = materialize(sets)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    candidates = _candidates(sets)
    texts = materialize(texts.join(candidates.select("doc").distinct(), "doc", "left_semi"))
    first = connected_components(_with_centre(candidates, texts, shingle, similarity))
    second = connected_components(_between_groups(candidates, first, texts, shingle, similarity))
    named = (sets.select("set0", "set1", "doc").join(first.withColumnRenamed("id", "doc"), "doc", "left")
             .select("set0", "set1", F.coalesce("component", "doc").alias("id"))
             .join(second, "id", "left").select("set0", "set1", F.coalesce("component", "id").alias("component_id")))
    out = described.select("doc", "n_shingles", "set0", "set1").join(named, ["set0", "set1"], "left")
    component = F.coalesce("component_id", "doc")
    return out.select(F.col("doc").alias(doc_id), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))
