"""Languages of texts. All texts are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from revlens.llm.language import language_of, language_profiles

WORDS = {
    "en": "the sun and these houses with thin things that think this through".split(),
    "es": "el sol y las casas con cosas que piensan en los años del niño".split(),
    "fr": "le soleil et les maisons avec des choses qui pensent à travers été".split(),
}


def sentences(rng, lang, n):
    return [" ".join(rng.choices(WORDS[lang], k=rng.choice([3, 8, 30]))) + rng.choice(["", ".", "\n"]) for _ in range(n)]


def grams(text):
    """Counts of the n-grams of a text, letter by letter."""
    line = "_"
    for c in text.lower():
        line += c if c.isalpha() else "_" if line[-1] != "_" else ""
    line += "_" if line[-1] != "_" else ""
    counts = Counter()
    for i, c in enumerate(line):
        counts[c] += c != "_"
        if i + 1 < len(line):
            counts[line[i : i + 2]] += 1
        if 0 < i < len(line) - 1 and c != "_":
            counts[line[i - 1 : i + 2]] += 1
    return +counts


def test_profiles_and_texts_equal_a_plain_count(spark):
    rng = random.Random(1)
    rows = [(t, lang) for lang in WORDS for t in sentences(rng, lang, 30)]
    profiles = language_profiles(spark.createDataFrame(rows, "text string, lang string").repartition(1)).collect()
    for lang in WORDS:
        counts = sum((grams(t) for t, own in rows if own == lang), Counter())
        order = sorted(counts, key=lambda g: (-counts[g], g))[:400]
        assert [p["gram"] for p in sorted(profiles, key=lambda p: p["place"]) if p["lang"] == lang] == order


def test_a_text_has_the_same_language_alone_and_among_others(spark):
    rng = random.Random(2)
    labelled = [(t, lang) for lang in WORDS for t in sentences(rng, lang, 40)]
    profiles = language_profiles(spark.createDataFrame(labelled, "text string, lang string")).cache()
    texts = ["the sun", "", "these", None, "123 .", "été", " \n"] + [t for lang in WORDS for t in sentences(rng, lang, 10)]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = table.withColumn("found", language_of(F.col("text"), profiles))
    together = {r["id"]: r["found"] for r in found.repartition(1).collect()}
    apart = {r["id"]: r["found"] for r in found.repartition(len(texts), "id").collect()}
    assert together == apart
    assert [together[i]["lang"] for i in (1, 3, 4, 6)] == ["und"] * 4 and together[1]["score"] == 0
    assert [together[i]["lang"] for i in range(7, 37)] == [lang for lang in WORDS for _ in range(10)]
