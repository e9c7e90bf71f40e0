"""Language identification on made-up languages, each with its own syllables."""

import random

from closewise.llm import languages
from tests.llm.texts import odd_rows

SYLLABLES = {"aa": ["the", "ing", "and", "wh", "ou", "st"], "bb": ["sch", "ein", "ung", "ich", "zu", "äß"],
             "cc": ["eau", "ç", "ment", "oi", "ré", "que"]}


def text(r, lang, words):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 4))) for _ in range(words))


def corpus(seed, n):
    r = random.Random(seed)
    return [(i, text(r, lang := r.choice("aab")[0] * 2 if i % 3 else "cc", r.randint(8, 300)), lang) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts_are_named_right(spark):
    rows = corpus(1, 400) + [(900, None, "aa"), (901, "no language given", None), (902, "", "bb"), (903, "123", "cc")]
    model = languages.fit(frame(spark, rows))
    assert [name for name, _ in model][0] == "aa" and {name for name, _ in model} == set(SYLLABLES)
    new = corpus(2, 300)
    found = languages.identify(frame(spark, new), model).select("language.*", "lang").toDF("guess", "score", "rejected", "lang")
    rows = found.collect()
    assert sum(x.guess == x.lang for x in rows) / len(rows) > 0.98
    assert all(0 <= x.score <= 1 for x in rows)
    assert sum(x.guess == x.lang for x in rows if not x.rejected) == sum(not x.rejected for x in rows)


def test_copies_teach_once_and_runs_agree(spark):
    rows = corpus(3, 60)
    once = languages.fit(frame(spark, rows))
    copied = languages.fit(frame(spark, rows + rows[:1] * 500).repartition(7))
    assert dict(once) == dict(copied)


def test_odd_texts_and_tables(spark):
    model = languages.fit(frame(spark, corpus(4, 60)))
    docs = spark.createDataFrame([*odd_rows(), (7, "12 + 3 = 15 — …")], "doc_id long, text string")
    found = {x.doc_id: x.language for x in languages.identify(docs, model).collect()}
    assert {i for i, x in found.items() if x.lang == languages.UNDETERMINED} == {900, 901, 902, 7}
    assert all(found[i].score == 0 and found[i].rejected for i in (900, 901, 902, 7))
    # a single-language model, and one that learned nothing
    assert languages.identify(docs, model[:1]).where("doc_id = 903").first().language.score == 1
    nothing = languages.fit(frame(spark, []))
    assert nothing == []
    assert {x.language.lang for x in languages.identify(docs, nothing).collect()} == {languages.UNDETERMINED}


def test_a_text_in_two_languages_is_rejected(spark):
    model = languages.fit(frame(spark, corpus(5, 200)))
    r = random.Random(6)
    mixed = " ".join(text(r, lang, 5) for _ in range(60) for lang in ("aa", "cc"))
    row = languages.identify(frame(spark, [(1, mixed, None)]), model, min_margin=0.2).first()
    assert row.language.rejected
