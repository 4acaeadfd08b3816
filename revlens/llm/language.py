"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a text or a language by
rank. A text has the language whose profile is the least out of place: for
each n-gram of the text, the difference of its two ranks, or the profile's
length where the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from revlens.llm.texts import give_back, slices, tidied

UNKNOWN = "und"
#: N-grams have up to three letters; a word end counts as one.
LONGEST = 3
#: Texts are counted in slices of this many bytes; their n-grams take about 50 times that.
COUNT_BYTES = 1 << 20


def counted(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How often each group of texts has each n-gram of lower-case letters.

    Other characters between letters count as one word end, and every text
    begins and ends with one. Returns the code points in use, of which the first, 0, is the word end, then
    (group, gram, count) by group and gram; :func:`numbered` says how grams are numbered."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    chars = np.frombuffer("\0".join(["", *lower.to_pylist(), ""]).encode("utf-32-le", "replace"), np.uint32)
    rows = np.repeat(group, np.asarray(pc.utf8_length(lower)).astype(np.int64) + 1)
    rows = np.append(rows, group[-1:])
    used = np.flatnonzero(np.bincount(chars))
    letters = np.array([0, *(c for c in used.tolist() if chr(c).isalpha())], np.int64)
    number = np.zeros(int(used[-1]) + 1, np.int64)
    number[letters] = np.arange(len(letters))
    codes = number[chars]
    keep = np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))
    codes, rows, wide = codes[keep], rows[keep], len(letters)
    every = wide + wide**2 + wide**3
    one = (rows * every + codes)[codes > 0]
    own = np.where(codes[1:] > 0, rows[1:], rows[:-1])  # a word end belongs to the letter beside it
    two = own * every + wide + codes[:-1] * wide + codes[1:]
    three = rows[1:-1] * every + wide + wide**2 + (codes[:-2] * wide + codes[1:-1]) * wide + codes[2:]
    keys = np.concatenate([one, two, three[codes[1:-1] > 0]])
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    count = np.diff(np.append(first, len(keys)))
    return letters, keys[first] // every, keys[first] % every, count


def spelled(grams: np.ndarray, letters: np.ndarray) -> list[str]:
    """N-grams as texts, with ``_`` for a word end."""
    wide, names = len(letters), ["_", *map(chr, letters[1:].tolist())]
    out = []
    for g in grams.tolist():
        if g < wide:
            out.append(names[g])
        elif g < wide + wide**2:
            out.append(names[(g - wide) // wide] + names[(g - wide) % wide])
        else:
            g -= wide + wide**2
            out.append(names[g // wide**2] + names[g // wide % wide] + names[g % wide])
    return out


def numbered(gram: str, letters: dict[str, int]) -> int:
    """The number of an n-gram among texts with these letters; -1 if they lack one of its letters."""
    wide, n = len(letters), 0
    if not all(c in letters for c in gram):
        return -1
    for c in gram:
        n = n * wide + letters[c]
    return n + sum(wide**i for i in range(1, len(gram)))


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", length: int = 400) -> DataFrame:
    """(lang, gram, place): the ``length`` most frequent n-grams of each language over all texts
    with a language, from place 0; ties go to the smaller n-gram. Rows without text or language are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            code, done = np.asarray(names.indices).astype(np.int64), 0
            for part in slices(batch.column(0), COUNT_BYTES):
                letters, of, grams, n = counted(part, code[done : done + len(part)])
                done += len(part)
                columns = [names.dictionary.take(pa.array(of)), pa.array(spelled(grams, letters)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    known = labelled.select(F.col(text), F.col(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    totals = known.mapInArrow(lambda batches: tidied(count(batches)), "lang string, gram string, n long")
    totals = totals.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return totals.withColumn("place", place - 1).where(F.col("place") < length).select("lang", "gram", "place")


class Profiles:
    """The profiles of some languages, ready to compare texts with."""

    def __init__(self, places: dict[str, dict[str, int]], length: int):
        self.langs, self.length = sorted(places), length
        self.grams = sorted({g for own in places.values() for g in own})
        self.place = np.array([[places[x].get(g, -1) for g in self.grams] + [-1] for x in self.langs], np.int64)

    def compare(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The closest language of each text and how close it is, from 0 to 1."""
        letters, row, gram, n = counted(texts, np.arange(len(texts)))
        bits = max(1, len(row)).bit_length()
        order = (row * (n.max(initial=0) + 1) - n << bits) + np.arange(len(row))  # by row, then the most frequent
        order.sort()
        order &= (1 << bits) - 1
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = rank < self.length
        row, rank, gram = row[top], rank[top], gram[order][top]
        alphabet = {"_": 0} | {chr(c): i for i, c in enumerate(letters.tolist()) if i}
        own = np.array([numbered(g, alphabet) for g in self.grams], np.int64)
        by_number = np.argsort(own)
        at = np.searchsorted(own, gram, sorter=by_number).clip(max=len(own) - 1)
        at = np.where(own[by_number[at]] == gram, by_number[at], len(own))
        apart = np.empty((len(self.langs), len(texts)))
        for i, place in enumerate(self.place):
            there = place[at]
            apart[i] = np.bincount(row, np.where(there < 0, self.length, np.abs(there - rank)), len(texts))
        used = np.bincount(row, minlength=len(texts))
        best = apart.argmin(axis=0)
        close = 1 - apart[best, np.arange(len(texts))] / np.maximum(1, used * self.length)
        return [self.langs[b] if u else UNKNOWN for b, u in zip(best, used, strict=True)], np.where(used > 0, close, 0.0)

    def closest(self, texts: pa.Array) -> pa.Array:
        """(lang, score) of each text, found in slices."""
        langs, scores = [], [np.zeros(0)]
        for part in slices(texts, COUNT_BYTES):
            lang, score = self.compare(part) if self.langs else ([UNKNOWN] * len(part), np.zeros(len(part)))
            langs += lang
            scores.append(score)
        columns = [pa.array(langs, pa.string()), pa.array(np.concatenate(scores), pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])


def language_of(text: Column | str, profiles: DataFrame, length: int = 400) -> Column:
    """(lang, score) of a text: the language whose profile is closest (the first
    by name among equals) and the closeness from 0 to 1. NULL, texts without any letter, and all texts when there are no
    profiles, are ``und`` with score 0. Fetches ``profiles``, which holds ``length`` rows for each language."""
    places: dict[str, dict[str, int]] = {}
    for row in profiles.toLocalIterator():
        places.setdefault(row["lang"], {})[row["gram"]] = row["place"]
    model = Profiles(places, length)

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = model.closest(texts)
        give_back()
        return found

    return identify(text)
