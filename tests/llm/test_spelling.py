"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
import re
from collections import Counter

import revlens.llm.spelling as module
from revlens.llm.spelling import spelling_variants, word_counts


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain(counts):
    found = {}
    for w, n in counts.items():
        own = [x for x in counts if near(w, x)]
        best = min(own, key=lambda x: (-counts[x], x), default=None)
        form = best if own and counts[best] >= 2 * n else None
        found[w] = [n, len(own), form, counts.get(form)]
    for w, row in found.items():
        while found[w][2]:
            w = found[w][2]
        row.append(w)
    return {w: tuple(row) for w, row in found.items()}


def made_up(rng, n):
    words = ["".join(rng.choices("abcdeéß", k=rng.choice([5, 5, 6, 7, 9]))) for _ in range(n)]
    for w in words[: n // 2]:
        i = rng.randrange(len(w))
        words.append(w[:i] + rng.choice(["", rng.choice("abxÿ"), w[i] + "a"]) + w[i + 1 :])
    return {w: rng.choice([3, 4, 7, 9, 20, 50]) for w in words} | {"a" * 3000: 5, "a" * 2999: 50, "日本語日本": 3, "日本語日": 9}


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_ROWS", 5)  # so that blocks are split
    counts = made_up(random.Random(1), 700)
    table = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 3, 1)], "word string, n long, length int")
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants(table).collect()}
    assert found == plain(counts)


def test_words_are_counted_in_whole_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["Élan", "élans", "HOUSES", "houses", "tree", "x1y", "naïveté", "don't"], k=200)) + rng.choice(".\n") for _ in range(40)]
    texts += [None, "", "longest" * 50_000]
    found = word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), least=1).collect()
    seen = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    assert {r["word"]: r["n"] for r in found} == {w: n for w, n in seen.items() if len(w) >= 5}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
