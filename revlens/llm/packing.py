"""Pack documents of tokens into as few sequences of equal length as possible.

How many pieces have which length is all that the plan needs, so it is made
from at most one count per length, however many documents there are:

1. Large pieces, by falling length, form groups of equal cardinality, whose lengths are rounded up to the group's largest.
2. For these few sizes, a linear program finds the configurations (how many pieces of each size share a sequence) that need the fewest sequences; new ones are generated until none helps.
3. Each configuration is used a whole number of times and filled with actual pieces of the groups.
4. All pieces left over, the small ones above all, go by falling length to the sequence that they fill best.

Pieces of a length are interchangeable: the plan sends ranges of their numbers to ranges of
sequences. Every piece has a number among those of its length, counted within each task and shifted by the counts of the tasks before.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from revlens.llm.texts import slices
from revlens.llm.work_tables import stored

#: More groups waste less by rounding, but the program takes longer.
GROUPS = 256

NUMBERED = [StructField("_size", IntegerType()), StructField("_task", IntegerType()), StructField("_rank", LongType())]

#: Pieces ``first_rank`` to ``last_rank - 1`` of a length go to as many sequences from ``sequence``, each at ``offset``.
Run = tuple[int, int, int, int, int]  # (length, first_rank, last_rank, sequence, offset)


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The linear program: how often to use which configurations (columns, pieces of each size) to
    meet ``demand`` with the fewest sequences. A revised simplex method with generated columns."""
    basis = np.diag(capacity // sizes).astype(float)
    used = demand / np.diag(basis)
    for _ in range(30 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            value = best[room - sizes[fits]] + worth[fits]
            i = int(value.argmax())
            best[room], last[room] = max((value[i], fits[i]), (best[room - 1], -1))
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out], basis[:, out] = ratio[out], column
    return basis.astype(np.int64), used


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS, large: float = 1 / 3) -> list[Run]:
    """Where the pieces go, given how many there are of each length. Pieces
    longer than ``large`` of the capacity are grouped. Depends on nothing else, and not on the order of ``counts``."""
    runs: list[Run] = []
    rank: dict[int, int] = defaultdict(int)
    left = {size: n for size, n in sorted(counts.items(), reverse=True) if n and size}
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # sequences (first, how many) by free tokens
    opened = 0

    def put(size: int, n: int, sequence: int, free: int) -> None:
        runs.append((size, rank[size], rank[size] + n, sequence, capacity - free))
        rank[size] += n

    grouped = {size: n for size, n in left.items() if capacity > size > capacity * large}
    each = -(-sum(grouped.values()) // groups) or 1
    supply: dict[int, list[list[int]]] = {}  # rounded size: [length, pieces], by falling length
    held, rounded = each, 0
    for size, n in grouped.items():
        while n:
            if held == each:
                held, rounded = 0, size
            take = min(n, each - held)
            supply.setdefault(rounded, []).append([size, take])
            held, n = held + take, n - take
    if supply:
        sizes = np.array(list(supply))
        ways, often = configurations(sizes, np.array([sum(n for _, n in own) for own in supply.values()], float), capacity)
        for way, n in zip(ways.T, np.floor(often + 1e-6).astype(int).tolist(), strict=True):
            parts = [(opened, n, capacity)] if n else []
            opened += n
            for size in np.repeat(sizes, way).tolist():
                after, stock = [], supply[size]
                for first, many, free in parts:
                    while many and stock:
                        length, there = stock[0]
                        take = min(many, there)
                        put(length, take, first, free)
                        left[length] -= take
                        after.append((first, take, free - length))
                        first, many, stock[0][1] = first + take, many - take, there - take
                        if not stock[0][1]:
                            stock.pop(0)
                    if many:
                        after.append((first, many, free))
                parts = after
            for first, many, free in parts:
                room[free].append((first, many))
    for size, n in left.items():
        while n:
            free = next((f for f in range(size, capacity + 1) if room[f]), None)
            if free is None:
                free, many = capacity, -(-n // (capacity // size))
                room[free].append((opened, many))
                opened += many
            first, many = room[free].pop()
            take = min(n, many)
            put(size, take, first, free)
            room[free - size].append((first, take))
            if many > take:
                room[free].append((first + take, many - take))
            n -= take
    return runs


#: A function for mapInArrow.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def numbering(length: str, capacity: int) -> Step:
    """Adds the size of each piece, the task, and the piece's number among those of its size in the task."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            size = np.asarray(batch.column(length).cast("int64").fill_null(0))
            size = np.where((size > 0) & (size <= capacity), size, 0)
            order = np.argsort(size, kind="stable")
            rank = np.empty(len(size), np.int64)
            rank[order] = np.arange(len(size)) - np.searchsorted(size[order], size[order])
            rank += seen[size]
            seen += np.bincount(size, minlength=capacity + 1)
            columns = [pa.array(size.astype(np.int32), mask=size == 0), pa.array(np.full(len(size), task, np.int32)), pa.array(rank)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "_size", "_task", "_rank"])

    return number


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length", groups: int = GROUPS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences are filled from offset 0 without gaps.

    A length must be from 1 to ``capacity``; rows whose length is NULL or outside have a NULL place. The pieces are stored first, so that their numbers stay the same if an executor is lost."""
    plain = pieces.drop("sequence_id", "offset", "_size", "_task", "_rank")
    schema = StructType([*plain.schema, *NUMBERED])
    return placed(stored(plain.mapInArrow(numbering(length, capacity), schema), "pieces"), capacity, groups)


def pack_texts(documents: DataFrame, capacity: int = 1024, groups: int = GROUPS, **settings) -> DataFrame:
    """The token pieces of all texts, packed: as :func:`pack` of :func:`token_pieces`, whose ``settings`` it takes, but in one step, with half as many Python workers."""
    source, cut, schema = piece_cutter(documents, capacity=capacity, **settings)
    number = numbering("length", capacity)
    numbered = source.mapInArrow(lambda batches: number(cut(batches)), f"{schema}, _size int, _task int, _rank long")
    return placed(stored(numbered, "pieces"), capacity, groups)


def placed(numbered: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Numbered pieces with their places instead of their numbers."""
    by_task = stored(numbered.where("_size is not null").groupBy("_size", "_task").agg(F.count("*").alias("n")), "lengths")
    counts = {r["_size"]: r["n"] for r in by_task.groupBy("_size").agg(F.sum("n").alias("n")).collect()}  # one row a length
    runs = np.array(sorted(plan_sequences(counts, capacity, groups)) or np.zeros((0, 5)), np.int64)
    begins = runs[:, 0] << 40 | runs[:, 1]

    @arrow_udf("sequence_id long, offset long")
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        known = np.asarray(size.is_valid())
        size, rank = (np.asarray(x.fill_null(0)).astype(np.int64) for x in (size, rank))
        run = runs[np.searchsorted(begins, size << 40 | rank, "right") - 1] if len(runs) else np.zeros((len(size), 5), np.int64)
        columns = [pa.array(x, mask=~known) for x in (run[:, 3] + rank - run[:, 1], run[:, 4])]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    order = Window.partitionBy("_size").orderBy("_task")
    before = by_task.select(
        F.col("_size").alias("_of"), F.col("_task").alias("_in"), (F.sum("n").over(order) - F.col("n")).alias("_before")
    )
    both = numbered.join(before, (F.col("_size") == F.col("_of")) & (F.col("_task") == F.col("_in")), "left")
    own = [c for c in numbered.columns if c not in ("_size", "_task", "_rank")]
    return both.withColumn("_place", place("_size", F.col("_rank") + F.col("_before"))).select(*own, "_place.sequence_id", "_place.offset")


#: Longer runs of blanks are more than the regular expression below can take; texts with one go to the slower ``tokenizers``.
LONGEST_BLANKS = 100_000

#: How byte-level vocabularies part a text before merging bytes.
PARTING = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level ``tokenizers`` file, for the faster tiktoken. The ids are the same, as the file
    must number its tokens in the order of its merges; a file that differs is an error."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    vocabulary, merges = saved["model"]["vocab"], saved["model"]["merges"]
    parts = saved["pre_tokenizer"]
    if saved["normalizer"] or parts["type"] != "ByteLevel" or parts["add_prefix_space"] or not parts.get("use_regex", True):
        raise ValueError(f"{path} isn't a plain byte-level vocabulary")
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if merged != sorted(merged):
        raise ValueError(f"{path} doesn't number its tokens by merge")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PARTING, mergeable_ranks=ranks, special_tokens=special)


def piece_cutter(
    documents: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, end: int = 2, capacity: int = 1024, keep_ids: bool = False
) -> tuple[DataFrame, Step, str]:
    """The columns to read, the step that makes token pieces of them, and its schema; :func:`token_pieces` says what they are."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = documents.schema[key].dataType.simpleString()
    names = ["piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_level_encoding(path)
        blanks = regex.compile(rf"\s{{{LONGEST_BLANKS}}}")

        def encoded(own: str) -> np.ndarray:
            if len(own) >= LONGEST_BLANKS and blanks.search(own):
                plain = Tokenizer.from_file(path)  # not kept, as it takes much memory and few texts need it
                return np.array(plain.encode(own, add_special_tokens=False).ids, np.uint32)
            return model.encode_to_numpy(own, allowed_special="all")

        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                rows, values = [], []
                for row, own in enumerate(part.to_pylist(), done):
                    ids = encoded(own or "").astype("<u4").tobytes() + last
                    n = len(ids) // 4
                    begins = [0, *range(n % capacity or capacity, n, capacity)]
                    for piece, (a, b) in enumerate(zip(begins, [*begins[1:], n], strict=True)):
                        rows.append(row)
                        mine = ids[4 * a : 4 * b]
                        values.append((piece, a, b - a, zlib.crc32(mine), *[mine] * keep_ids))
                done += len(part)
                columns = zip(*values, strict=True)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *arrays], [key, *names])

    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return documents.select(F.col(key), F.col(text)), cut, schema


def token_pieces(documents: DataFrame, **settings) -> DataFrame:
    """(key, piece, start, length, ids_crc32) of every document's token ids, followed by the id ``end``.

    A document longer than ``capacity`` is cut so that only its first piece may be shorter. A NULL text is
    empty and makes one piece with ``end`` alone. ``tokenizer`` is the path of a byte-level ``tokenizers`` file, by default the one in the folder
    TOKENIZER_DIR. ``keep_ids`` adds the ids themselves, as little-endian unsigned 32-bit numbers, in ``ids``."""
    source, cut, schema = piece_cutter(documents, **settings)
    return source.mapInArrow(cut, schema)
