"""Single stages of the corpus pipeline. The documents are made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_wrong_labels_are_mended(spark):
    english = "the weather was good and we went to the river with all of our friends"
    german = "das Wetter war gut und wir gingen mit allen unseren Freunden an den Fluss"
    rows = [(i, f"{german if i % 2 else english} {i}", "de" if i % 2 else "en") for i in range(40)]
    rows += [(40, german, "en"), (41, english, None)]
    found = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r["doc_id"]: r["lang"] for r in found} == {i: "de" if i % 2 else "en" for i in range(40)} | {40: "de", 41: "en"}


def test_different_texts_under_one_id_stay(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, one, "en"), (1, other, "en"), (1, one, "en"), (2, other + " more", "en"), (3, third, "en"), (4, None, "en"), (None, one, "en")]
    found = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    expected = {(1, one), (1, other), (3, third), (4, None), (None, one)}
    assert len(found) == len(expected) and {(r["doc_id"], r["text"]) for r in found} == expected
