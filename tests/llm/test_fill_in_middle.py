"""Fill-in-the-middle examples against plain Python, and the boundary set against a list."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F
import pytest

from closewise.llm import fill_in_middle as fim
from tests.llm.texts import odd_rows, sentence, table

TOKENS = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc, text):
    """(n, form, prefix length, middle length, example) worked out token by token."""
    text = text or ""
    tokens = TOKENS.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_python_and_restore_exactly(spark):
    r = random.Random(5)
    rows = odd_rows() + [(i, sentence(r, r.randint(1, 60))) for i in range(300)]
    # marks in the text, marks cut in half by the text's own characters, 4-byte characters, line ends
    rows += [(1000, "a <P> b"), (1001, "<" * 50), (1002, "<S" * 40), (1003, "x<M" * 30), (1004, "🙂🙃a b🙂" * 9),
             (1005, "a\nb\r\n\n"), (1006, "$1 \\2 $0" * 8), (5, "the same id again"), (5, "the same id again")]
    made = fim.fill_in_middle(table(spark, rows, "cut body form"))
    assert made.columns == ["doc_id", "text", "cut", "body", "form", "example"]
    got = made.select("doc_id", "text", "body", "example.*", fim.restore(F.col("example.text"), F.col("example.form"))
                      .alias("restored")).toDF("doc_id", "source", "body", "text", "form", "n", "prefix", "middle", "restored")
    found = sorted(((x.doc_id, x.source, x.n, x.form, x.prefix, x.middle, x.text) for x in got.collect()), key=repr)
    assert found == sorted(((doc, text, *expected(doc, text)) for doc, text in rows), key=repr)
    assert {x[3] for x in found} == {"plain", "psm", "spm"}
    assert all(x.restored == (x.source or "") and x.body == "kept" for x in got.collect())


def test_no_documents(spark):
    assert fim.fill_in_middle(table(spark, [])).count() == 0


@pytest.mark.parametrize("positions, kinds", [
    (range(200_000), {fim.RunContainer}),
    (range(0, 3 << 16, 2), {fim.BitmapContainer}),
    (range(0, 200_000, 50), {fim.ArrayContainer}),
    ([0], {fim.ArrayContainer}),
    ([*range(60_000), *range(70_000, 130_000, 3), *range(400_000, 400_005, 2), 10_000_000],
     {fim.RunContainer, fim.BitmapContainer, fim.ArrayContainer}),
])
def test_boundary_set_selects_every_position(positions, kinds):
    positions = list(positions)
    places = fim.BoundarySet(np.array(positions))
    assert {type(c) for c in places.containers} == kinds
    assert len(places) == len(positions)
    step = max(1, len(positions) // 5000)
    assert [places.select(k) for k in range(0, len(positions), step)] == positions[::step]
    assert places.select(len(positions) - 1) == positions[-1]
