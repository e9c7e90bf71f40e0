"""Benchmark decontamination: training text that repeats test items word for word.

The n-word windows of the test items form a hash table that is broadcast;
every training text is scanned once against it, without a shuffle.  A hash
that is found is verified on the words themselves, so a collision never
removes text.  A benchmark of more than ``BROADCAST_BYTES`` is not sent whole:
its windows stay in a table, and only a filter of fixed size is broadcast.  What
passes it is joined with the table.  Both ways give the same result.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  An item with fewer words than a window is one window; an item
or text that is null, empty or without words never matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.llm.arrow_text import (ALPHANUMERIC, Texts, Words, chunks, find_words, hash_ranges, mix, scan, whole_windows,
                                      window_hashes)
from closewise.session import materialize

BROADCAST_BYTES = 2 << 20
FILTER_BITS = 1 << 28
WORD = r"[0-9A-Za-z\P{ASCII}]+"
FOUND = "n_words bigint, hit_spans array<array<bigint>>, hit_items array<string>"


def _spaced(texts: Texts, words: Words) -> tuple[bytes, np.ndarray]:
    """The words with one space after each, and where each word begins there."""
    lengths = words.ends - words.starts
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    keep = np.frombuffer(texts.data.tobytes().translate(ALPHANUMERIC), np.bool_)
    out = np.full(begins[-1], 32, np.uint8)
    place = np.ones(begins[-1], bool)
    place[begins[1:] - 1] = False
    out[place] = texts.data[keep]
    return out.tobytes(), begins


def window_table(items: list[tuple], window: int) -> dict[int, tuple]:
    """The windows of some test items by length: hashes in order, a filter, phrases, and the items that hold each.

    ``items`` are (item id, text) pairs; an id may repeat or be null.
    """
    column = pa.array([text for _, text in items], pa.string())
    found: dict[tuple[int, bytes], set] = {}
    for texts in chunks(column):
        texts = texts.lower()
        words = find_words(texts, ALPHANUMERIC)
        hashes = hash_ranges(texts.data, words.starts, words.ends)
        spaced, at = _spaced(texts, words)
        for row, (low, high) in enumerate(zip(words.rows[:-1], words.rows[1:], strict=True)):
            length = int(min(window, high - low))
            if not length:
                continue
            keys = window_hashes(hashes[low:high], length)
            for k, key in enumerate(keys.tolist(), int(low)):
                entry = found.setdefault((length, key, spaced[at[k]:at[k + length]]), set())
                entry.add(items[texts.first + row][0])
    tables = {}
    for length in sorted({key[0] for key in found}):
        entries = sorted((key[1], key[2], tuple(i for i in ids if i is not None))
                         for key, ids in found.items() if key[0] == length)
        hashes = np.array([e[0] for e in entries], np.uint64)
        # a bit for the top 20 bits of each hash turns most windows away at once
        top = np.zeros(1 << 20, bool)
        top[(hashes >> np.uint64(44)).astype(np.int64)] = True
        tables[length] = hashes, top, [e[1] for e in entries], [e[2] for e in entries]
    return tables


def find_hits(tables: dict[int, tuple], texts: Texts, words: Words) -> list[tuple[int, int, tuple]]:
    """Verified (first word, window length, item ids) over the words of ``texts``."""
    out = []
    hashes = hash_ranges(texts.data, words.starts, words.ends)
    spaced = None
    for length, (keys, top, phrases, ids) in tables.items():
        candidates = window_hashes(hashes, length)
        likely = np.flatnonzero(top[(candidates >> np.uint64(44)).astype(np.int64)])
        if not len(likely):
            continue
        found = np.searchsorted(keys, candidates[likely])
        real = keys[np.minimum(found, len(keys) - 1)] == candidates[likely]
        likely, found = likely[real], found[real]
        likely_inside = whole_windows(words, length)[likely]
        likely, found = likely[likely_inside], found[likely_inside]
        if len(likely) and spaced is None:
            spaced, at = _spaced(texts, words)
        for word, entry in zip(likely.tolist(), found.tolist(), strict=True):
            phrase = spaced[at[word]:at[word + length]]
            while entry < len(keys) and keys[entry] == candidates[word]:
                if phrases[entry] == phrase:
                    out.append((word, length, ids[entry]))
                    break
                entry += 1
    return out


def _items(benchmark: DataFrame, item_id: str, text: str, min_words: int) -> DataFrame:
    """(id, text) of the items with at least ``min_words`` words."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where(
        F.col("text").isNotNull())
    return items.where(F.regexp_count("text", F.lit(WORD)) >= min_words) if min_words > 1 else items


def _runs(hit: list[tuple]) -> list[list[int]]:
    """Hits (first word, end, first byte, end) as maximal runs of words: [first byte, end, number of words]."""
    runs: list[list[int]] = []
    reached = first = -1
    for word, end, start_byte, end_byte in sorted(hit):
        if word > reached or not runs:
            first = word
            runs.append([start_byte, end_byte, end - word])
        elif end > reached:
            runs[-1][1:] = [end_byte, end - first]
        reached = max(reached, end)
    return runs


def _mark_from_broadcast(docs: DataFrame, items: DataFrame, text: str, window: int) -> DataFrame:
    """``docs`` with the struct ``found``, from a window table that every task carries."""
    table = docs.sparkSession.sparkContext.broadcast(window_table([tuple(r) for r in items.toLocalIterator()], window))

    def mark(column: pa.Array) -> pa.Array:
        counts, spans, items = [np.zeros(0, np.int64)], [], []
        for texts in chunks(column):
            texts = texts.lower()
            words = find_words(texts, ALPHANUMERIC)
            hits: list[list] = [[] for _ in range(len(texts))]
            named: list[set] = [set() for _ in range(len(texts))]
            found = find_hits(table.value, texts, words)
            rows = np.searchsorted(words.rows, [h[0] for h in found], "right") - 1
            for (word, length, ids), row in zip(found, rows.tolist(), strict=True):
                base = int(texts.offsets[row])
                hits[row].append((word, word + length, int(words.starts[word]) - base, int(words.ends[word + length - 1]) - base))
                named[row].update(ids)
            counts.append(words.counts())
            spans += [_runs(h) for h in hits]
            items += [sorted(x) for x in named]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts)), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
             pa.array(items, pa.list_(pa.string()))], names=["n_words", "hit_spans", "hit_items"])

    return docs.withColumn("found", F.arrow_udf(mark, FOUND)(F.col(text)))


def _windows(texts: Texts, lengths: list[int], likely=None) -> Iterator[tuple]:
    """(text, first word, length, hash, phrase, first byte, end) of the windows in ``texts`` that ``likely`` lets through."""
    words = find_words(texts, ALPHANUMERIC)
    hashes, spaced = hash_ranges(texts.data, words.starts, words.ends), None
    for length in lengths:
        keys = mix(window_hashes(hashes, length) + np.uint64(length))
        inside = whole_windows(words, length)[:len(keys)]
        at = np.flatnonzero(inside & likely(keys) if likely else inside)
        if len(at) and spaced is None:
            spaced, begins = _spaced(texts, words)
        rows = np.searchsorted(words.rows, at, "right") - 1
        for word, row in zip(at.tolist(), rows.tolist(), strict=True):
            base = int(texts.offsets[row])
            yield (row, word - int(words.rows[row]), length, int(keys[word].view(np.int64)),
                   spaced[begins[word]:begins[word + length]].decode(), int(words.starts[word]) - base,
                   int(words.ends[word + length - 1]) - base)


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """(key, phrase, length, ids): every different window of the items, and the items that hold it."""

    def cut(batch):
        for texts in chunks(batch.column(1)):
            texts = texts.lower()
            counts = find_words(texts, ALPHANUMERIC).counts()
            lengths = np.unique(np.minimum(counts, window))
            found = [w for w in _windows(texts, lengths[lengths > 0].tolist()) if w[2] == min(window, counts[w[0]])]
            yield [batch.column(0).take(pa.array([texts.first + w[0] for w in found], pa.int64())),
                   pa.array([w[3] for w in found], pa.int64()), pa.array([w[4] for w in found], pa.string()),
                   pa.array([w[2] for w in found], pa.int32())]

    cut_up = scan(items, ["id", "text"], cut, "id string, key bigint, phrase string, length int")
    return cut_up.groupBy("key", "phrase", "length").agg(F.collect_set("id").alias("ids"))


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """A Bloom filter of the window keys, ``FILTER_BITS`` long whatever the benchmark holds."""
    bit = F.explode(F.array(F.pmod("key", F.lit(FILTER_BITS)), F.pmod(F.shiftright("key", 32), F.lit(FILTER_BITS))))
    words = windows.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _mark_by_join(docs: DataFrame, items: DataFrame, text: str, window: int) -> DataFrame:
    """``docs`` with the struct ``found``, for a benchmark of any size.

    A filter of fixed size turns most windows of the texts away where they are
    read; the others are joined with those of the benchmark and verified.
    """
    windows = materialize(_item_windows(items, window))
    bits = docs.sparkSession.sparkContext.broadcast(_filter_bits(windows))
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())

    def is_set(place: np.ndarray) -> np.ndarray:
        place = (place & np.int64(FILTER_BITS - 1))
        return (bits.value[place >> 6] >> (place & 63)) & 1 == 1

    def likely(keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        return is_set(keys) & is_set(keys >> 32)

    def look(column: pa.Array) -> pa.Array:
        counts, found = [np.zeros(0, np.int64)], []
        for texts in chunks(column):
            texts = texts.lower()
            counts.append(find_words(texts, ALPHANUMERIC).counts())
            own: list[list] = [[] for _ in range(len(texts))]
            for row, word, length, key, phrase, start, end in _windows(texts, lengths, likely):
                own[row].append({"key": key, "phrase": phrase, "word": word, "end": word + length, "from": start, "to": end})
            found += own
        numbers = [(name, pa.int64()) for name in ("word", "end", "from", "to")]
        kind = pa.struct([("key", pa.int64()), ("phrase", pa.string()), *numbers])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(found, pa.list_(kind))],
                                          names=["n_words", "seen"])

    seen = F.arrow_udf(look, "n_words bigint, seen array<struct<"
                             "key:bigint,phrase:string,word:bigint,end:bigint,from:bigint,to:bigint>>")
    # stored, so that each row keeps its number
    rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number"),
                                   seen(F.col(text)).alias("own")))
    hits = rows.select("number", F.explode("own.seen").alias("w")).select("number", "w.*").join(
        windows.select("key", "phrase", "ids"), ["key", "phrase"])
    merge = F.arrow_udf(lambda column: pa.array(
        [_runs([tuple(h.values()) for h in hit]) for hit in column.to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "array<array<bigint>>")
    marked = hits.groupBy("number").agg(
        F.collect_set(F.struct("word", "end", "from", "to")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items")).select(
            "number", merge("hits").alias("spans"), "items")
    none = F.array().cast("array<array<bigint>>"), F.array().cast("array<string>")
    return rows.join(marked, "number", "left").select("doc.*", F.struct(
        F.col("own.n_words").alias("n_words"), F.coalesce("spans", none[0]).alias("hit_spans"),
        F.coalesce("items", none[1]).alias("hit_items")).alias("found"))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10, min_item_words: int = 1,
                       broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items`` added.

    ``hit_spans`` are the maximal runs of hit words as [first byte, last byte
    + 1, number of words] of the UTF-8 text, in order; ``hit_items`` the ids (as
    text, sorted) of the items found.  Columns of those names are replaced.
    Items with fewer than ``min_item_words`` words are not looked for.
    """
    added = ("n_words", "hit_spans", "hit_items")
    carried = docs.drop(*added)
    items = _items(benchmark, item_id, item_text, min_item_words)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # the row travels as one column, so that no name of its own can clash
    rows = carried.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    marked = (_mark_from_broadcast if size <= broadcast_bytes else _mark_by_join)(rows, items, "text", window)
    return marked.select("row.*", *[f"found.{name}" for name in added])


def contamination_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One row per document: its words, how many lie in test items, and which items.

    ``items_sha256`` digests the comma-joined item ids, sorted as text.
    """
    text = options.get("text", "text")
    marked = mark_contamination(docs.select(doc_id, text), benchmark, **options)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span[2])
    return marked.select(
        doc_id, "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for value, cuts in zip(text, spans, strict=True):
        cuts = cuts.as_py()
        if not cuts:
            out.append(value.as_py())
            continue
        raw, kept, at = value.as_buffer().to_pybytes(), [], 0
        for start, end, _ in cuts:
            kept.append(raw[at:start])
            at = end
        out.append(b"".join([*kept, raw[at:]]).decode())
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **options) -> DataFrame:
    """``docs`` without what they share with the benchmark, columns unchanged.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` keeps
    all documents and cuts the hit words out of their texts.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    text = options.get("text", "text")
    kept = docs.withColumnsRenamed({n: f"own_{n}" for n in ("n_words", "hit_spans", "hit_items") if n in docs.columns})
    marked = mark_contamination(kept, benchmark, **options)
    if remove == "documents":
        out = marked.where(F.size("hit_spans") == 0)
    else:
        cut = F.arrow_udf(_cut, "string")
        out = marked.withColumn(text, F.when(F.size("hit_spans") == 0, F.col(text)).otherwise(
            cut(F.col(text), F.col("hit_spans"))))
    out = out.drop("n_words", "hit_spans", "hit_items")
    return out.withColumnsRenamed({f"own_{n}": n for n in ("n_words", "hit_spans", "hit_items") if n in docs.columns})
