"""Words and hashes of whole text columns, computed on Arrow buffers with numpy.

A text column reaches a Python worker as one buffer of UTF-8 bytes.  The
functions here find and hash every word of a batch without making a Python
string per row or word, so a scan costs a few nanoseconds a byte.  Rows are
handled in chunks of a few megabytes, which bounds the memory of a task
whatever the batch holds; one very long text is a chunk of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 1 << 14
# Words are hashed in stretches of this many bytes, so that arrays stay in the cache.
STRETCH = 1 << 17

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Word bytes of two notions of a word, for text whose A-Z are lower-cased:
# everything but ASCII white space; digits, letters and all non-ASCII characters.
NOT_SPACE = bytes(0 if b == 32 or 9 <= b <= 13 else 1 for b in range(256))
ALPHANUMERIC = bytes(1 if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256))

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER = powers(_BASE, STRETCH)
_INVERSE = powers(pow(_BASE, -1, 1 << 64), STRETCH)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string or binary column; a null reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8)


@dataclass
class Texts:
    """Rows ``first`` to ``first + len`` of a batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        data = np.frombuffer(self.data.tobytes().translate(LOWER), np.uint8)
        return Texts(self.first, data, self.offsets)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a column in runs of rows of about ``limit`` bytes."""
    offsets, data = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, row + CHUNK_ROWS, rows)
        low, high = offsets[row], offsets[end]
        yield Texts(row, data[low:high], offsets[row:end + 1] - low)
        row = end


@dataclass
class Words:
    """Words of some texts: byte ranges, and ``rows[i]:rows[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())


def find_words(texts: Texts, kind: bytes) -> Words:
    """Maximal runs of the word bytes of ``kind``; a word never crosses texts."""
    n = len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts.offsets), np.int64))
    inside = np.frombuffer(texts.data.tobytes().translate(kind), np.bool_)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cut = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    begins[cut] = inside[cut]
    closes[cut - 1] = inside[cut - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges ascend and do not overlap.

    Prefix sums of a polynomial give the hash of any range by one subtraction.
    Ranges longer than a stretch are rare and are digested one by one.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + STRETCH - 1, "right"))
        if j <= i:
            digest = hashlib.blake2b(data[base:int(ends[i])].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        piece = data[base:int(ends[j - 1])].astype(np.uint64)
        piece += np.uint64(1)
        piece *= _POWER[:len(piece)]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece, out=total[1:])
        s = starts[i:j] - base
        out[i:j] = (total[ends[i:j] - base] - total[s]) * _INVERSE[s]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += words[k:k + n]
    return mix(out)


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Marks the word positions at which ``length`` words of one text begin."""
    n = max(0, int(words.rows[-1]) - length + 1)
    inside = np.ones(n, bool)
    for k in range(1, length):
        # the window that starts k words before a text's end would run over it
        late = words.rows[1:] - k
        inside[late[(late >= 0) & (late < n)]] = False
    # a text shorter than a window has all its words within reach of its own end
    return inside


def to_signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def scan(df: DataFrame, columns: Iterable, function, schema: str) -> DataFrame:
    """Run ``function(RecordBatch) -> iterator of columns`` over the named columns of every row."""
    names = [part.split()[0].strip("`") for part in schema.split(", ")]

    def batches(incoming):
        for batch in incoming:
            for columns_out in function(batch):
                yield pa.RecordBatch.from_arrays(columns_out, names=names)

    return df.select(*columns).mapInArrow(batches, schema)
