"""License notices against a plain search. All texts are made up for the tests."""

import random
import re

from revlens.llm.license_scan import NOTICES, PHRASES, find_notices

SCHEMA = "doc_id long, text string, row string, words int, notice double"  # the last three clash with inner names


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in enumerate(texts)], SCHEMA)


def plain(text):
    """(number of words, places of all phrases with their labels)."""
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase in PHRASES:
        wanted = phrase.text.split()
        found += [(i, phrase.label) for i in range(len(own)) if own[i : i + len(wanted)] == wanted]
    return len(own), sorted(found)


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["Under", "the", "MIT", "license", "apache", "License,", "Version", "2", "2.0", "cc", "BY", "nc", "cc-by-nc", "été", "\n", "x²", "_", "K"]
    texts = [" ".join(rng.choices(parts, k=rng.choice([1, 4, 30, 300]))) for _ in range(300)]
    texts += [None, "", " .,", "cc by", "cc by nc", "CC-BY-NC cc by nc", "under the MIT license " * 3000]
    found = {r["doc_id"]: r for r in find_notices(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        exact = [(n["first_word"], n["label"]) for n in found[i]["notices"] if n["exact"]]
        assert (found[i]["n_words"], sorted(exact)) == plain(text)


def test_altered_notices_are_found_once_each(spark):
    grant = NOTICES[0].text.split()
    filler = [f"w{i}" for i in range(30)]
    with_more = grant[:9] + ["very"] + grant[9:]
    with_less = grant[:7] + grant[8:]
    texts = [" ".join(filler + own + filler) for own in (grant, with_more, with_less, grant[:8], grant[::-1])]
    texts.append(" ".join(grant + filler + with_more))
    found = {r["doc_id"]: r["notices"] for r in find_notices(table(spark, texts)).collect()}
    assert [[n["label"] for n in found[i]] for i in range(6)] == [["mit"]] * 3 + [[], [], ["mit", "mit"]]
    assert found[0][0]["first_word"] == 30 and found[0][0]["score"] == 1.0
    assert 0.8 <= found[2][0]["score"] < 1


def test_repeated_rows_and_empty_tables(spark):
    twice = table(spark, ["cc by nc"]).union(table(spark, ["cc by nc"])).union(table(spark, ["cc by nc"]).selectExpr("null", "text", "row", "words", "notice"))
    assert sorted(len(r["notices"]) for r in find_notices(twice).collect()) == [1, 1, 1]
    assert find_notices(table(spark, ["x"]).where("doc_id < 0")).collect() == []
