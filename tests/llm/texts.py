"""Small corpora for the tests, with the rows that real tables surprise a job with.  All text is made up."""

from __future__ import annotations

import random
import re

ALPHANUMERIC = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOT_SPACE = re.compile("[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    """A-Z alone lower-cased."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text: str | None, kind=ALPHANUMERIC) -> list[str]:
    return kind.findall(lower(text))


def sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice(["ka", "lo", "mi", "té", "ru", "ß"]) for _ in range(r.randint(1, 4)))
                    for _ in range(n)).capitalize() + "."


def odd_rows() -> list:
    """(id, text): null, empty, blank, one word, one very long word, no ASCII, a long text."""
    return [(900, None), (901, ""), (902, " \n\t "), (903, "One"), (904, "x" * 200_000), (905, "éß " * 50),
            (906, "Same line again. " * 3000), (907, "a\x00b\x7fc"), (None, "A text without an id.")]


def table(spark, rows: list, extra: str = ""):
    """Documents with further columns, some named like those that operators use inside."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "doc_id long, text string")
    for name in extra.split():
        df = df.withColumn(name, F.lit("kept"))
    return df
