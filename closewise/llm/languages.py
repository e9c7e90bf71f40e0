"""Language identification by compression.

A text shrinks most next to text of its own language.  For each language a
bounded sample of labelled texts becomes a raw-content dictionary of a
zstandard compressor.  A text is encoded with every language's dictionary, and
the language with the smallest total is chosen.  When the runner-up comes close,
the choice is marked as rejected.

Texts are compressed whole, in pieces of a few kilobytes: far into a long text
the encoder would find all it needs in the text itself, and the dictionary would
no longer matter.  Only letters count; what stands between words reads as one
space.  Of languages that tie, the more frequent one in training is chosen.

A text that is null or has no letter is "und" (undetermined), with score 0.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.functions.lookups import literal_map, map_value

UNDETERMINED = "und"

# The sample behind each language's dictionary: about this many different texts,
# of each its first characters, and at most this many bytes in all.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 600
DICTIONARY_BYTES = 64 << 10
# The most languages a model holds, those with the most texts.
MAX_LANGUAGES = 200

LEVEL = 6
PIECE = 4096
# A runner-up within this share of the smallest size makes a choice uncertain.
MIN_MARGIN = 0.01

# ASCII characters other than small letters read as spaces.
_SPACED = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


# (language, dictionary) pairs, the language with the most training texts first.
LanguageModel = list[tuple[str, bytes]]


def letters(text: str | None) -> bytes:
    """The words of a text with one space between them; empty if it has no letter."""
    if not text or not any(c.isalpha() for c in text):
        return b""
    return b" ".join(text.lower().encode().translate(_SPACED).split())


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn a dictionary for every language that ``docs`` names; rows without text or language teach nothing.

    The sample is drawn by the hash of the text, so copies count once and the
    model is the same on every run.
    """
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0)).withColumn("hash", F.xxhash64("text"))
    frequent = known.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("hash").alias("different")).orderBy(
            F.desc("n"), "lang").limit(MAX_LANGUAGES).collect()
    if not frequent:
        return []
    # texts whose hash lies in the lowest part, as large a part as gives the wanted number of different ones
    part = literal_map([(row.lang, SAMPLE_TEXTS / row.different) for row in frequent], "string", "double")
    drawn = known.where(F.pmod("hash", F.lit(1 << 40)) < map_value(part, F.col("lang")) * (1 << 40))
    excerpts = drawn.groupBy("lang", "hash").agg(F.min(F.substring("text", 1, SAMPLE_CHARS)).alias("text"))
    samples: dict[str, list] = {row.lang: [] for row in frequent}
    for row in excerpts.orderBy("lang", "hash").collect():
        samples[row.lang].append(letters(row.text))
    return [(name, b" ".join(parts)[:DICTIONARY_BYTES]) for name, parts in samples.items()]


class Classifier:
    """One compressor for each language of a model."""

    def __init__(self, model: LanguageModel):
        self.names = [name for name, _ in model]
        self.compressors = []
        for _, content in model:
            # a dictionary needs eight bytes to be one
            dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def sizes(self, text: bytes) -> list[int]:
        pieces = [text[k:k + PIECE] for k in range(0, len(text), PIECE)]
        return [sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors]

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin): the score is 0.5 for a tie and nears 1 as the runner-up falls behind."""
        found = letters(text)
        if not found or not self.names:
            return UNDETERMINED, 0.0, 0.0
        sizes = self.sizes(found)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1:]
        if not others:
            return self.names[best], 1.0, 1.0
        margin = min(others) / sizes[best] - 1
        return self.names[best], 1 - 0.5 / (1 + 20 * margin), margin


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", min_margin: float = MIN_MARGIN,
             out: str = "language") -> DataFrame:
    """``docs`` with the struct ``out``: lang, score (0 to 1) and rejected (true where the margin is narrow).

    The model is broadcast: ``DICTIONARY_BYTES`` for each language.  A column
    named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    made = []

    def classify(column: pa.Array) -> pa.Array:
        if not made:
            made.append(Classifier(shared.value))
        found = [made[0].classify(value.as_py()) for value in column]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
             pa.array([f[2] < min_margin for f in found], pa.bool_())], names=["lang", "score", "rejected"])

    return docs.withColumn(out, F.arrow_udf(classify, "lang string, score double, rejected boolean")(F.col(text)))
