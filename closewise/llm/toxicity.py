"""Toxicity scores from a learned lexicon, misspellings included.

Training learns which words and word stems mark toxic texts.  They form a trie;
scoring walks it with the Levenshtein automaton of each word, so that one
changed, missing or extra letter does not hide a term.  A term counts by its
context: a hit near other hits is abuse, one between quotation marks may only
report it.  A logistic model over these counts gives the score.

The model is fitted on at most about ``MAX_TRAINING_ROWS`` labelled texts, chosen by
their hash; everything it then scores is scanned whole, in place and without a
shuffle.  Only the text is ever used.  Words are runs of ASCII letters, digits
and non-ASCII characters, A-Z lower-cased; a null text reads as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.llm.arrow_text import ALPHANUMERIC, Texts, Words, chunks, find_words, hash_ranges, scan, window_hashes
from closewise.session import materialize

MAX_TRAINING_ROWS = 8000
MAX_TERMS = 500
# Twice the logarithm of a likelihood ratio that chance reaches once in a million terms or less.
LEAST_RATIO = 25
# Stems of these lengths stand for all words that begin with them.
STEM_LENGTHS = (5, 6, 7)
# Shorter terms must match as they are; one edit would turn them into other words.
MIN_FUZZY = 5
NEARBY_WORDS = 12
QUOTES = ('"', "“", "”", "„", "«", "»", "‘")
FEATURES = 7


@dataclass(frozen=True)
class Match:
    """How a word matches the lexicon: the term's weight, and whether it is misspelled."""

    weight: float
    fuzzy: bool


def build_trie(terms: dict[str, float]) -> dict:
    """Nested dicts by letter; key "" holds (weight, is a stem).  Terms ending in * are stems."""
    root: dict = {}
    for term, weight in terms.items():
        node = root
        for letter in term.removesuffix("*"):
            node = node.setdefault(letter, {})
        node[""] = weight, term.endswith("*"), len(term.removesuffix("*"))
    return root


def match_word(trie: dict, word: str) -> Match | None:
    """The best term within one edit of ``word``; a stem matches the word's beginning.

    Each state is a trie node, the letters of the word read, and whether the
    one edit is spent; states without a next letter die out at once.
    """
    best = None
    n = len(word)
    stack = [(trie, 0, False)]
    while stack:
        node, i, edited = stack.pop()
        if "" in node:
            weight, stem, length = node[""]
            # one more letter at the end of the word is an edit too
            fuzzy = edited or not stem and i < n
            if (stem or i == n or i == n - 1 and not edited) and (not fuzzy or length >= MIN_FUZZY):
                if best is None or (fuzzy, -weight) < (best.fuzzy, -best.weight):
                    best = Match(weight, fuzzy)
        letter = word[i] if i < n else None
        if letter in node:
            stack.append((node[letter], i + 1, edited))
        if edited:
            continue
        following = word[i + 1] if i + 1 < n else None
        if following in node:
            stack.append((node[following], i + 2, True))  # an extra letter before this one
        for other, child in node.items():
            if other and other != letter:
                if letter in child or "" in child and i == n:
                    stack.append((child, i, True))  # the word lacks this letter
                if i < n and (following in child or "" in child):
                    stack.append((child, i + 1, True))  # another letter in its place
    return best


def _pieces(terms: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Tables of the terms' first two bytes and of the three after them.

    With one edit, a word keeps one of the two pieces, the second one moved by
    a byte at most (two for a non-ASCII letter).
    """
    first, second = np.zeros(1 << 16, bool), np.zeros(1 << 24, bool)
    for term in terms:
        raw = term.removesuffix("*").encode()
        first[int.from_bytes(raw[:2].ljust(2, b"\0"), "big")] = True
        if len(raw) >= MIN_FUZZY:
            second[int.from_bytes(raw[2:5], "big")] = True
    return first, second


class Lexicon:
    """Finds the words of many texts that match the lexicon."""

    def __init__(self, terms: dict[str, float]):
        self.trie = build_trie(terms)
        self.first, self.second = _pieces(terms)
        self.known: dict[int, Match | None] = {}

    def find(self, texts: Texts, words: Words) -> tuple[np.ndarray, list[Match]]:
        """Word numbers that match, ascending, and their matches."""
        data = np.concatenate([texts.data, np.zeros(8, np.uint8)]).astype(np.int32)
        pair = data[:-1] << 8 | data[1:]
        triple = pair[:-1] << 8 | data[2:]
        likely = self.first[pair[words.starts]]
        length = words.ends - words.starts
        for shift in (0, 1, 2, 3, 4):
            likely |= self.second[triple[words.starts + shift]] & (length >= shift + 2)
        at = np.flatnonzero(likely)
        hashes = hash_ranges(texts.data, words.starts[at], words.ends[at])
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > 1 << 20:
            self.known.clear()
        matches = []
        for key, k in zip(keys.tolist(), at[first].tolist(), strict=True):
            if key not in self.known:
                word = texts.data[words.starts[k]:words.ends[k]].tobytes()
                # no term is this long, so only stems can match and they need no more
                self.known[key] = match_word(self.trie, word[:80].decode(errors="ignore"))
            matches.append(self.known[key])
        hit = np.array([m is not None for m in matches], bool)[back] if len(at) else np.zeros(0, bool)
        return at[hit], [matches[b] for b in back[hit].tolist()]


def _features(lexicon: Lexicon, texts: Texts) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text."""
    texts = texts.lower()
    words = find_words(texts, ALPHANUMERIC)
    out = np.zeros((len(texts), FEATURES))
    out[:, 0] = 1
    out[:, 1] = np.log1p(words.counts()) / 10
    if not len(words.starts):
        return out
    at, matches = lexicon.find(texts, words)
    if not len(at):
        return out
    rows = np.searchsorted(words.rows, at, "right") - 1
    weight = np.array([m.weight for m in matches])
    fuzzy = np.array([m.fuzzy for m in matches])
    close = np.zeros(len(at), bool)
    near = (np.diff(at) <= NEARBY_WORDS) & (np.diff(rows) == 0)
    close[1:] |= near
    close[:-1] |= near
    quoted = np.zeros(len(at), bool)
    for k, word in enumerate(at.tolist()):
        row = rows[k]
        low = words.starts[max(words.rows[row], word - NEARBY_WORDS)]
        high = words.ends[min(words.rows[row + 1] - 1, word + NEARBY_WORDS)]
        before = texts.data[low:words.starts[word]].tobytes().decode(errors="ignore")
        after = texts.data[words.ends[word]:high].tobytes().decode(errors="ignore")
        quoted[k] = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
    for column, chosen in ((2, ~fuzzy & ~quoted), (3, fuzzy & ~quoted), (4, quoted), (5, close & ~quoted)):
        np.add.at(out[:, column], rows[chosen], weight[chosen])
    out[:, 6] = out[:, 2] / np.maximum(words.counts(), 1) * 20
    out[:, 2:6] = np.log1p(out[:, 2:6])
    return out


def one_of_each(training: DataFrame) -> DataFrame:
    """(text, label) rows without most copies and near copies.

    Copies of one toxic text would make each of its words look toxic.  Near
    copies share the least of their three-word windows' hashes with high
    probability; four such orders leave few of them.
    """
    keys = ["key0", "key1", "key2", "key3"]

    def sketch(batch):
        least = []
        for texts in chunks(batch.column(0)):
            texts = texts.lower()
            words = find_words(texts, ALPHANUMERIC)
            hashes = hash_ranges(texts.data, words.starts, words.ends)
            for low, high in zip(words.rows[:-1], words.rows[1:], strict=True):
                own = window_hashes(hashes[low:high], int(min(3, high - low)))
                least.append([int((own * np.uint64(m)).min() >> np.uint64(1)) if low < high else 0 for m in (1, 3, 5, 7)])
        yield [batch.column(0), batch.column(1), *[pa.array([row[k] for row in least], pa.int64()) for k in range(4)]]

    rows = scan(training, ["text", "label"], sketch,
                "text string, label int, " + ", ".join(f"{key} bigint" for key in keys))
    for key in keys:
        one = F.max_by(F.struct("text", "label", *keys), F.struct("label", "text"))
        rows = rows.groupBy(key).agg(one.alias("row")).select("row.*")
    return rows.select("text", "label")


def _term_counts(training: DataFrame) -> DataFrame:
    """(term, toxic texts, other texts) with that term; words and stems alike."""

    def count(batch):
        counts: dict[str, list] = {}
        labels = batch.column(1).to_pylist()
        for texts in chunks(batch.column(0)):
            texts = texts.lower()
            words = find_words(texts, ALPHANUMERIC)
            for row in range(len(texts)):
                own = slice(words.rows[row], words.rows[row + 1])
                found = {texts.data[a:b].tobytes() for a, b in zip(words.starts[own], words.ends[own], strict=True)}
                found = {w.decode() for w in found if len(w) <= 60}
                terms = {f"{w[:k]}*" for w in found for k in STEM_LENGTHS if len(w) > k} | found
                for term in terms:
                    counts.setdefault(term, [0, 0])[labels[texts.first + row]] += 1
        yield [pa.array(list(counts), pa.string()), pa.array([c[1] for c in counts.values()], pa.int64()),
               pa.array([c[0] for c in counts.values()], pa.int64())]

    counted = scan(training, ["text", "label"], count, "term string, toxic bigint, other bigint")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_terms(training: DataFrame, toxic: int, other: int) -> dict[str, float]:
    """Terms that mark toxic texts, with their log-odds; at most ``MAX_TERMS``.

    Among millions of words some are rare enough to stand in toxic texts alone
    by chance.  A term counts if its likelihood ratio is beyond that.  A stem
    and the words it covers say the same, so the clearest of them stays.
    """
    share = toxic / (toxic + other)

    def part(count: Column, total: Column, expected: float) -> Column:
        return F.when(count > 0, count * F.log(count / (total * expected))).otherwise(0.0)

    def odds(column: str, total: int) -> Column:
        return F.log((F.col(column) + 0.5) / (F.lit(total) - F.col(column) + 0.5))

    n = F.col("toxic") + F.col("other")
    rest, total = F.lit(toxic) - F.col("toxic"), F.lit(toxic + other) - n
    ratio = 2 * (part(F.col("toxic"), n, share) + part(F.col("other"), n, 1 - share)
                 + part(rest, total, share) + part(total - rest, total, 1 - share))
    ranked = (_term_counts(training).withColumn("ratio", ratio)
              .withColumn("weight", odds("toxic", toxic) - odds("other", other))
              .where((F.col("ratio") > LEAST_RATIO) & (F.col("weight") > 1))
              .orderBy(F.desc("ratio"), "term").limit(20 * MAX_TERMS).collect())
    terms: dict[str, float] = {}
    for row in ranked:
        plain = row.term.removesuffix("*")
        taken = any(plain[:k] + "*" in terms for k in STEM_LENGTHS) or (
            row.term.endswith("*") and any(t.startswith(plain) for t in terms))
        if not taken and len(terms) < MAX_TERMS:
            terms[row.term] = float(row.weight)
    return terms


def _feature_rows(texts: DataFrame, columns: list, terms: dict[str, float], kinds: str) -> DataFrame:
    made = []

    def rows(batch):
        if not made:
            made.append(Lexicon(terms))
        for part in chunks(batch.column(0)):
            values = _features(made[0], part)
            yield [*[batch.column(i + 1).slice(part.first, len(part)) for i in range(len(columns))],
                   pa.array(list(values), pa.list_(pa.float64()))]

    return scan(texts, ["text", *columns], rows, f"{kinds}, features array<double>")


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps with an L2 penalty (none on the constant)."""
    beta, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms with weights, and the coefficients of the features."""

    terms: dict
    coefficients: tuple


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``key`` has a 0 or 1 in ``labels``.

    Without labels of both kinds, every text scores the share of toxic ones, or 0.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(
        F.max(label).cast("int").alias("label"))
    rows = known.count()
    if rows > max_rows:
        known = known.where(F.pmod(F.xxhash64(key), F.lit(rows)) < max_rows)
    # the chosen ids are bounded by max_rows, so they are safe to broadcast
    labelled = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(known), key).select("text", "label")
    training = materialize(one_of_each(labelled).repartition(12))
    seen = {r.label: r["count"] for r in training.groupBy("label").count().collect()}
    toxic, other = seen.get(1, 0), seen.get(0, 0)
    if not toxic or not other:
        constant = 30.0 if toxic else -30.0
        return ToxicityModel({}, (constant, *[0.0] * (FEATURES - 1)))
    terms = learn_terms(training, toxic, other)
    rows = _feature_rows(training, ["label"], terms, "label int").collect()
    beta = _fit(np.array([r.features for r in rows]), np.array([r.label for r in rows], float))
    return ToxicityModel(terms, tuple(beta.tolist()))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``out``."""
    made = []
    terms, beta = model.terms, np.array(model.coefficients)

    def rate(column: pa.Array) -> pa.Array:
        if not made:
            made.append(Lexicon(terms))
        parts = [1 / (1 + np.exp(-np.clip(_features(made[0], part) @ beta, -30, 30))) for part in chunks(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(out, F.arrow_udf(rate, "double")(F.col(text)))
