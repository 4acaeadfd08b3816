"""Counts of word pieces against a plain greedy search. The words and vocabularies are drawn for the test."""

import random

from revlens.llm.word_pieces import PieceCounter


def greedy(word, first, later):
    n, at, pieces = 0, 0, first
    while at < len(word):
        size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in pieces), 0)
        if size or pieces is later:
            n += 1 if size else len(word[at].encode())
            at += size or 1
        else:
            n += "" in first
        pieces = later
    return n


def test_uncovered_characters_count_as_their_bytes():
    counter = PieceCounter(["", "a", "ab"], ["a", "b", "bc"])
    assert [counter.count(w) for w in ("ab", "a\u00e9b", "a\U0001f600" + "b" * 1000, "\u5b57", "b")] == [1, 4, 1005, 4, 2]


def test_counts_equal_those_of_a_greedy_search():
    rng = random.Random(4)
    drawn = lambda most: "".join(rng.choices("abc\u00e9\u5b57", k=rng.randint(1, most)))
    for _ in range(200):
        first, later = {drawn(4) for _ in range(6)} | {""}, {drawn(4) for _ in range(8)}
        counter = PieceCounter(first, later)
        for word in (drawn(12) for _ in range(50)):
            assert counter.count(word) == greedy(word, first, later), (word, first, later)
