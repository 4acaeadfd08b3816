"""Group the spelling variants of words by products of letter counts.

Words that differ by one inserted, deleted or replaced character have letter counts whose squared distance is at most two. These distances come for whole blocks of words at once from
one product of matrices, and only what is that close is compared letter by letter.

A block has the words of one length that also have equally many letters of each of a few classes. One edit changes two of these
numbers at most, by one, so every word meets its own block and the few next to it, and no near pair is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from revlens.llm.texts import slices
from revlens.llm.work_tables import stored

#: Runs of basic and Latin-1 letters.
WORD = "[A-Za-zÀ-ÿ]+"
#: Letters belong to a class by their code point. A block's number holds how many letters each class has, ten bits apart.
CLASSES = 5
STEP = 10
#: Columns of letter counts; letters are dealt to them by their code point.
COLUMNS = 32
#: A task counts up to so many different words before it passes them on.
COUNTED = 500_000
#: Larger blocks are split, and every visiting word goes to all parts.
PART_ROWS = 8192


def word_counts(documents: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, pattern: str = WORD) -> DataFrame:
    """(word, n): the runs of letters of all texts with ``shortest`` characters or more that occur ``least`` times or more. Only A-Z are
    lower-cased. NULL and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = regex.compile(pattern), Counter()

        def counted() -> pa.RecordBatch:
            long = {w: n for w, n in seen.items() if len(w) >= shortest}
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                for own in pc.ascii_lower(part.drop_null()).to_pylist():
                    seen.update(words.findall(own))
                    if len(seen) > COUNTED:
                        yield counted()
        yield counted()

    found = documents.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """All characters of some words, one after the other."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)


@arrow_udf(LongType())
def block_number(words: pa.Array) -> pa.Array:
    """How many letters of each class a word has, as one number."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.utf8_length(words)), dtype=np.int64)])
    worth = np.int64(1) << (code_points(words) % CLASSES).astype(np.int64) * STEP
    total = np.concatenate([[0], np.cumsum(worth, dtype=np.int64)])
    return pa.array(total[ends[1:]] - total[ends[:-1]])


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each kind the words, given as rows, have."""
    at = np.arange(len(letters))[:, None] * COLUMNS + letters % COLUMNS
    return np.bincount(at.ravel(), minlength=len(letters) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b``, as rows of letters, differ by one edit; those of ``a`` are as long as those of ``b`` or longer by one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    head = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= b.shape[1]


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of words from ``a`` and ``b`` that differ by one edit."""
    own, other = letter_counts(a), letter_counts(b)
    square, found = (other * other).sum(axis=1), [(np.zeros(0, int),) * 2]
    rows = max(1, (1 << 22) // max(1, len(b)))
    for i in range(0, len(a), rows):
        some = own[i : i + rows]
        p, q = np.nonzero((some * some).sum(axis=1)[:, None] + square - 2 * (some @ other.T) <= 2)
        for j in range(0, len(p), 1 << 16):
            x, y = p[j : j + (1 << 16)] + i, q[j : j + (1 << 16)]
            near = one_edit(a[x], b[y])
            found.append((x[near], y[near]))
    p, q = zip(*found, strict=True)
    return np.concatenate(p), np.concatenate(q)


def compare(block: pa.Table) -> pa.Table:
    """Of each word in a block or visiting it, how many near words it has there, and the most frequent of them (the first by code point among equals)."""
    block = block.sort_by("word").combine_chunks()
    guest, visits, length = (np.asarray(block[c].combine_chunks().cast("int32")) for c in ("guest", "visits", "length"))
    hosts, n = np.flatnonzero(guest == 0), np.asarray(block["n"])
    who, near = [np.zeros(0, int)], [np.zeros(0, int)]
    for size in np.unique(length[guest == 1]) if len(hosts) else []:
        guests = np.flatnonzero((guest == 1) & (length == size))
        a, b = near_pairs(*(code_points(block["word"].take(pa.array(rows))).reshape(len(rows), -1) for rows in (guests, hosts)))
        a, b = guests[a], hosts[b]
        away = visits[a] == 1  # words at home here are guests too, and so meet from both sides
        who += [a, b[away]]
        near += [b, a[away]]
    who, near = np.concatenate(who), np.concatenate(near)
    order = np.lexsort((near, -n[near], who))
    who, near = who[order], near[order]
    one, first, many = np.unique(who, return_index=True, return_counts=True)
    word = lambda rows: block["word"].take(pa.array(rows))
    return pa.table({"word": word(one), "n_near": many.astype(np.int64), "best": word(near[first]), "best_n": n[near[first]]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) of the ``words`` (word, n) that have a near one."""
    home = words.select("word", "n", F.length("word").alias("length"), block_number("word").alias("block"))
    home = stored(home, "word-blocks")
    crowded = home.groupBy("length", "block").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).where("parts > 1")
    crowded = stored(crowded, "crowded-blocks").withColumnsRenamed({"length": "size"})
    one = [F.lit(1 << STEP * c) for c in range(CLASSES)]
    own, place = F.col("block"), lambda size, block, visits: F.struct(size.alias("size"), block.alias("block"), F.lit(visits).alias("visits"))
    places = [place(F.col("length"), own, False)]
    places += [place(F.col("length") - 1, own - x, True) for x in one]
    places += [place(F.col("length"), own - one[i] + one[j], True) for i in range(CLASSES) for j in range(i)]
    parts = F.coalesce("parts", F.lit(1))
    hosts = home.withColumn("size", F.col("length")).join(crowded, ["size", "block"], "left")
    hosts = hosts.select("word", "n", "length", "size", "block", F.lit(False).alias("visits"), F.lit(False).alias("guest"), F.pmod(F.hash("word"), parts).alias("part"))
    guests = home.select("word", "n", "length", F.explode(F.array(*places)).alias("at")).select("word", "n", "length", "at.*")
    guests = guests.join(crowded, ["size", "block"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    guests = guests.select("word", "n", "length", "size", "block", "visits", F.lit(True).alias("guest"), "part")
    found = hosts.union(guests).groupBy("size", "block", "part").applyInArrow(compare, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("back"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", "b.best", (-F.col("b.back")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that begins at each word of ``forms`` (word, form) ends. Each pass doubles the steps taken.
    Chains must have no circle."""
    found = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        found = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``words`` (word, n) with how many others differ from each by one edit (``n_near``), its more usual ``form`` with the count ``form_n``, and its ``root``.

    The form is the most frequent near word, the first by code point among equals, if that is at least ``times`` as frequent as the word itself, with
    ``times`` of 2 or more; else it is NULL. The root is the last of the forms of forms, or the word itself. Words that come in several rows count together;
    NULL is left out."""
    words = stored(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = stored(words.join(near_words(words), "word", "left"), "near-words")
    usual = F.col("best_n") >= F.col("n") * times
    known = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")
    )
    return known.join(roots(known.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
