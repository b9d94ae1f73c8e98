"""Language identification: held-out accuracy on small made-up texts, and odd rows."""

import collections
import random

import numpy as np
from pyspark.sql import functions as F

from salesflow.llm import language_id

WORDS = {
    "en": "the and with this that from have which would there their about could other into than time these people water",
    "de": "der und die das nicht eine mit sich auf für werden auch nach wird über einen schon durch gegen straße",
    "fr": "les des une est que dans pour qui sur avec plus par mais être cette sont deux aussi après français",
}


def sentence(draw, lang):
    return " ".join(draw.choices(WORDS[lang].split(), k=draw.randint(4, 30))).capitalize() + "."


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(4)
    rows = [(i, sentence(draw, lang), lang) for i in range(600) for lang in [draw.choice(["en", "en", "en", "de", "fr"])]]
    rows += [(600, None, "en"), (601, "No language.", None), (None, "Nor an id.", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    profiles = language_id.learn_profiles(docs.where("doc_id % 3 != 1"), documents=60)
    found = docs.where("doc_id % 3 = 1 AND text IS NOT NULL AND lang IS NOT NULL").select(
        "lang", language_id.identify(F.col("text"), profiles).alias("p")).collect()
    assert sorted(profiles) == ["de", "en", "fr"]
    assert sum(r.p.lang == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 < r.p.score < 1 for r in found)


def test_texts_without_letters_and_tables_without_labels(spark):
    texts = [None, "", " \n", "12 ²½ _!", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("lang", F.lit(None).cast("string"))
    none = language_id.learn_profiles(docs)
    assert none == {}
    some = {"en": language_id.profile("a bad cab"), "de": language_id.profile("zu")}
    for profiles, last in ((none, "und"), (some, "en")):
        found = docs.select("doc_id", language_id.identify(F.col("text"), profiles).alias("p")).orderBy("doc_id").collect()
        assert [r.p.lang for r in found] == ["und"] * 4 + [last]


def test_counts_are_those_of_all_runs_in_parts_too(monkeypatch):
    text = "Ab c, ab! " * 9
    grams, counts = language_id.count_ngrams(text)
    padded = " " + " ".join("ab c ab".split() * 9) + " "
    want = collections.Counter(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    del want[" "]

    def code(run):
        return sum(ord(c) << 21 * k for k, c in enumerate(reversed(run)))

    assert dict(zip(grams.tolist(), counts.tolist())) == {code(g): n for g, n in want.items()}
    monkeypatch.setattr(language_id, "PART", 1 << 12)
    draw = random.Random(0)
    long = " ".join(sentence(draw, "fr") for _ in range(2000))
    parts = language_id.profile(long, 100)
    monkeypatch.undo()
    assert len(np.intersect1d(parts, language_id.profile(long, 100))) >= 98
