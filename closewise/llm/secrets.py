"""Secret scan: credentials by their written form, and random strings by their token efficiency.

Three forms are found by pattern: a password, secret, token or API key that is
assigned a value of 12 characters or more; an access key id; a hexadecimal
string of 16 digits or more.  Other keys carry no such mark but are random,
and a byte-pair vocabulary trained on text cannot merge random characters: a
name or word takes three characters a token or more, a random string under
two.  Strings of 20 characters or more are therefore encoded, and those with few
characters a token are reported.  Readable parts at either end, such as the
folders before a key in a path, are left out first.  Digests of the usual
lengths, UUIDs and numbers are known identifiers and are not tested, nor is a
string inside a span already found.

Spans are code points, end exclusive.  A null or empty text has none.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

KEYWORD = re.compile(r"password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
MIN_ASSIGNED = 12
# Runs are maximal, so a least length in the pattern drops just the shorter runs.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_RANDOM = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM)
PART = re.compile(r"[A-Za-z0-9]+")

DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)")
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
MAX_CHARS_PER_TOKEN = 2.2

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A tiktoken vocabulary file; by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def is_known_identifier(text: str) -> bool:
    """A digest of a usual length, a UUID, or a string without letters."""
    return bool(len(text) in DIGEST_LENGTHS and DIGEST.fullmatch(text) or UUID.fullmatch(text)
                or not any(c.isalpha() for c in text))


class Scanner:
    """Finds the secret spans of a text."""

    def __init__(self, ranks: dict[bytes, int], max_chars_per_token: float = MAX_CHARS_PER_TOKEN):
        self.encoding = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.limit = max_chars_per_token
        self.random_part = lru_cache(1 << 16)(self._random_part)

    def _is_readable(self, part: str) -> bool:
        """A known identifier, a single token, or as many characters a token as a word has."""
        tokens = len(self.encoding.encode_ordinary(part))
        return tokens == 1 or len(part) >= self.limit * tokens or is_known_identifier(part)

    def _random_part(self, text: str) -> tuple[int, int] | None:
        """Where a string is random, readable parts at its ends left out; None if it is not."""
        if is_known_identifier(text):
            return None
        odd = [m.span() for m in PART.finditer(text) if not self._is_readable(m[0])]
        if not odd or (end := odd[-1][1]) - (start := odd[0][0]) < MIN_RANDOM or self._is_readable(text[start:end]):
            return None
        return start, end

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind, end) in order; ``kind`` is an index of KINDS."""
        found = []
        # an assignment needs one of two signs, which most texts lack
        if (":" in text or "=" in text) and KEYWORD.search(text):
            found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        covered = list(found)
        for m in CANDIDATE.finditer(text):
            if part := self.random_part(m[0]):
                start, end = m.start() + part[0], m.start() + part[1]
                if not any(a <= start and end <= b for a, _, b in covered):
                    found.append((start, 3, end))
        return sorted(found)


def _scanner(spark: SparkSession, vocabulary: str | None, max_chars_per_token: float):
    """A function that gives each Python worker one scanner; the vocabulary is broadcast (under 1 MB)."""
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))
    made = []

    def scanner() -> Scanner:
        if not made:
            made.append(Scanner(ranks.value, max_chars_per_token))
        return made[0]

    return scanner


def find_secrets(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN, out: str = "secrets") -> DataFrame:
    """``docs`` with column ``out``: the spans as array<struct<kind, start, end>>."""
    scanner = _scanner(docs.sparkSession, vocabulary, max_chars_per_token)

    def find(column: pa.Array) -> pa.Array:
        scan = scanner()
        rows = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in scan.spans(value.as_py() or "")]
                for value in column]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return docs.withColumn(out, F.arrow_udf(find, "array<struct<kind:string,start:bigint,end:bigint>>")(F.col(text)))


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: spans of each pattern kind, their digest, and all spans as text.

    A span is written ``kind:start:end``; spans are joined by commas in order.
    """
    found = find_secrets(docs.select(doc_id, text), text, out="secrets", **options).select(doc_id, "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def write(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        doc_id, count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(write(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        write(F.col("secrets")).alias("spans"), count("random").alias("n_random"))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", vocabulary: str | None = None,
           max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mark``; rows without secrets are unchanged."""
    scanner = _scanner(docs.sparkSession, vocabulary, max_chars_per_token)

    def clean(column: pa.Array) -> pa.Array:
        scan, rows = scanner(), []
        for value in column:
            value = value.as_py()
            spans = scan.spans(value) if value else []
            if spans:
                kept, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        kept += [value[at:start], mark]
                    at = max(at, end)
                value = "".join([*kept, value[at:]])
            rows.append(value)
        return pa.array(rows, pa.string())

    return docs.withColumn(text, F.arrow_udf(clean, "string")(F.col(text)))
