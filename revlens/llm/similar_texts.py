"""Join documents whose sets of word n-grams (shingles) are alike, by exact Jaccard similarity.

Two sets that are alike differ in few shingles. When all shingles are dealt by a hash to more segments than
that, two alike documents have at least one segment in common, so documents are only compared when they share the content of a
segment. Documents of different size have different limits, so segments are made for bands of sizes; a document also takes
part in the bands above in which it may have a partner.

A band whose documents are so small that single segments say little uses fewer, larger segments
instead, of which one differs by one shingle at most; these are indexed with all subsets that lack one shingle. The cheaper way is chosen by the expected number of rows and chance matches.

Candidates are first compared by a sketch: one bit for each of 1024 or more parts of the universe, set where a document has an odd
number of shingles. Two sets differ in at least as many shingles as their sketches do in bits, so no alike pair fails.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from revlens.llm.components import components
from revlens.llm.texts import Memo, slices, tidied
from revlens.llm.work_tables import stored

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)

SKETCH_BITS = 1024
#: A signature with more documents is split, and each pair of its parts is compared on its own.
PART_ROWS = 2048
#: Signatures are counted in so many passes, each over a part of them, as most are unique and would all have to be kept at once.
PASSES = 4
#: Up to so many signatures are sent to all tasks, to find the documents that have them without another shuffle of all.
BROADCAST_ROWS = 1_000_000
#: Documents of small signatures are compared in groups of about this many.
GROUP_ROWS = 4096
#: Pairs of texts are compared in tasks of about this many, as Spark hands a task's texts over in large batches, which would fill its memory.
TEXT_PAIRS = 1000


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _HALF)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> _HALF)


def word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def shingles(text: bytes, width: int, hashes: Memo) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes. Words are parted by ASCII white space and A-Z count as a-z.
    Fewer words than ``width`` make one shingle; no word makes none."""
    words = text.lower().split()
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(own):
        return own
    n = max(1, len(own) - width + 1)
    joined = np.zeros(n, np.uint64)
    for i in range(min(width, len(own))):
        joined = _mixed(joined * _ODD + own[i : i + n])
    return np.unique(joined)


class Band(NamedTuple):
    """Sizes from ``low`` to ``high`` and their segments. Alike sets have ``spare`` + 1 segments in
    common, or, with ``lacking``, as many that differ by one shingle at most."""

    low: int
    high: int
    segments: int
    spare: int
    lacking: bool


@lru_cache
def band_from(low: int, percent: int) -> Band:
    """The band that begins with size ``low``, for similarities of ``percent`` or more.

    Spare segments let sets pass over those that say nothing, but they make all smaller. The cheapest way is taken, by the signatures of a set and
    the unlike sets among a hundred thousand that share one by chance."""
    high = max(low, low * 5 // 4)
    differ = 2 * high * (100 - percent) // (100 + percent)
    if not differ:
        return Band(low, high, 1, 0, False)

    def cost(band: Band) -> float:
        each = low / band.segments
        poor = band.segments * math.exp(-each) * (1 + each * band.lacking)  # segments that may have nothing in common, on average
        keeps_all = math.erfc((band.spare + 0.5 - poor) / math.sqrt(2 * poor)) / 2
        chance = 0.02 ** max(0.0, each - band.lacking) + keeps_all * math.exp(-each)
        return (band.segments + high * band.lacking) * (1 + 1e5 * chance)

    few = (differ + 2) // 2
    ways = [Band(low, high, differ + 1 + n, n, False) for n in range(differ + 9)] + [Band(low, high, few + n, n, True) for n in range(few + 9)]
    return min(ways, key=cost)


def bands_for(size: int, percent: int) -> list[Band]:
    """The band of a size, and those above where it may have a partner."""
    found, low = [], 1
    while low * percent <= size * 100:
        band = band_from(low, percent)
        if band.high >= size:
            found.append(band)
        low = band.high + 1
    return found


def signatures(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two alike sets share at least one.

    A segment says nothing if it may be empty in both sets: if it has no shingle, or, where one may be lacking, a single one. Sets that have no more such segments than
    the band has to spare sign nothing empty: then they also share a segment that says something with any alike set. Sets with more sign everything."""
    out = []
    for band in bands_for(len(own), percent) if len(own) else []:
        segment = ((_mixed(own + _ODD) >> _HALF) * np.uint64(band.segments) >> _HALF).astype(np.int64)
        total = np.zeros(band.segments, np.uint64)
        np.add.at(total, segment, own)
        size = np.bincount(segment, minlength=band.segments)
        passes = (size <= band.lacking).sum() <= band.spare
        place = np.arange(band.segments, dtype=np.uint64) + np.uint64(band.low << 32)
        use = size > 0 if passes else np.ones(band.segments, bool)
        out.append(_mixed(_mixed(total[use]) + place[use]))
        if band.lacking:
            use = size[segment] > 1 if passes else np.ones(len(own), bool)
            out.append(_mixed(_mixed(total[segment[use]] - own[use]) + place[segment[use]]))
    return np.unique(np.concatenate(out)) if out else own


def sketch(own: np.ndarray) -> bytes:
    """For each part of the universe, whether a set has an odd number of shingles there. Large sets have more parts, by powers of two."""
    parts = max(SKETCH_BITS, 1 << (len(own) - 1).bit_length()) if len(own) else SKETCH_BITS
    part = (own >> np.uint64(20)).astype(np.int64) % parts
    return np.packbits(np.bincount(part, minlength=parts).astype(np.uint8) & 1).tobytes()


def folded(bits: bytes, size: int) -> np.ndarray:
    """A sketch as it would be with only ``size`` bytes of parts."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, size // 8), axis=0)


def as_rows(sketches: list[bytes], size: int = SKETCH_BITS // 8) -> np.ndarray:
    """All sketches as rows of ``size`` bytes of parts, the fewest unless given."""
    same = [x if len(x) == size else folded(x, size).tobytes() for x in sketches]
    return np.frombuffer(b"".join(same), np.uint64).reshape(len(same), size // 8)


def may_be_alike(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these sketches, row by row, can be alike; ``sizes`` are the sums of both sizes."""
    return np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) * (100 + percent) <= sizes * (100 - percent)


def near(a: list[bytes], b: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """The same by whole sketches, with all the parts that both have."""
    least = np.array([min(len(x), len(y)) for x, y in zip(a, b, strict=True)], np.int64)
    passed = np.zeros(len(least), bool)
    for size in np.unique(least).tolist():
        rows = np.flatnonzero(least == size)
        one, other = (as_rows([side[i] for i in rows], size) for side in (a, b))
        passed[rows] = may_be_alike(one, other, sizes[rows], percent)
    return passed


def shingle_sets(documents: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """(id, n_shingles, set_high, set_low, sketch, signatures); the two hashes are equal for equal sets only."""
    kind = documents.schema[key].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(word_hash)
        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                own = [shingles(t or b"", width, hashes) for t in part.cast(pa.binary()).to_pylist()]
                marks = [signatures(s, percent) for s in own]
                ends = np.concatenate([[0], np.cumsum([len(m) for m in marks])])
                columns = [
                    batch.column(0).slice(done, len(part)),
                    pa.array([len(s) for s in own], pa.int64()),
                    pa.array(np.array([_mixed(s).sum(dtype=np.uint64) for s in own], np.uint64).view(np.int64)),
                    pa.array(np.array([_mixed(s ^ _ODD).sum(dtype=np.uint64) for s in own], np.uint64).view(np.int64)),
                    pa.array([sketch(s) for s in own], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(marks).view(np.int64))),
                ]
                done += len(part)
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_high", "set_low", "sketch", "signatures"])

    schema = f"id {kind}, n_shingles long, set_high long, set_low long, sketch binary, signatures array<long>"
    return documents.select(F.col(key), F.col(text)).mapInArrow(lambda batches: tidied(describe(batches)), schema)


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts (id, text) are alike: by their sketches, then by their exact sets."""

    @arrow_udf("boolean")
    def close_by(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(near(a.to_pylist(), b.to_pylist(), np.asarray(sizes), percent))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(word_hash)
        sets = Memo(lambda text: shingles(text, width, hashes), 50)
        for batch in batches:
            passed = []
            for x, y in zip(batch.column(2).cast(pa.binary()), batch.column(3).cast(pa.binary()), strict=True):
                one, other = sets[x.as_py()], sets[y.as_py()]
                both = len(np.intersect1d(one, other, assume_unique=True))
                passed.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    def of(table: DataFrame, end: str) -> DataFrame:
        return table.select(F.col("id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in table.columns if c != "id"))

    sizes = sets.where("n_shingles > 0").select("id", "n_shingles", "sketch")
    close = pairs.join(of(sizes, "a"), "a").join(of(sizes, "b"), "b")
    close = close.where(close_by("sketch_a", "sketch_b", F.col("n_shingles_a") + F.col("n_shingles_b")))
    close = stored(close.select("a", "b").distinct(), "close-pairs")
    named = close.select(F.col("a").alias("id")).union(close.select("b")).distinct()
    needed = stored(texts.join(named, "id").where("text is not null"), "close-texts")
    both = close.join(of(needed, "a"), "a").join(of(needed, "b"), "b").select("a", "b", "text_a", "text_b")
    kind = texts.schema["id"].dataType.simpleString()
    dealt = both.repartition(close.count() // TEXT_PAIRS + 1, "a", "b")
    return dealt.mapInArrow(lambda batches: tidied(alike(batches)), f"a {kind}, b {kind}")


def pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (mark, id, component, n, n_shingles, sketch) that share a mark but no component and may be alike.

    ``n`` is the number of members of the mark. They are compared within tasks, in blocks; only what passes becomes a row."""
    kind = members.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("mark").combine_chunks()
        mark, part, size = (np.asarray(group[c]) for c in ("mark", "part", "n_shingles"))
        component = np.asarray(group["component"].combine_chunks().dictionary_encode().indices)
        whole = group["sketch"].to_pylist()
        bits, within = as_rows(whole), group["low"][0] == group["high"][0]
        a, found = np.arange(len(mark)), [(np.zeros(0, np.int64),) * 2]
        for away in range(1, len(mark)):  # each row with the one so far behind it, as long as a mark has so many
            a = a[a + away < len(mark)]
            a = a[mark[a] == mark[a + away]]
            if not len(a):
                break
            p = a[(component[a] != component[a + away]) & (within | (part[a] != part[a + away]))]
            p = p[may_be_alike(bits[p], bits[p + away], size[p] + size[p + away], percent)]
            p = p[near([whole[i] for i in p], [whole[i + away] for i in p], size[p] + size[p + away], percent)]
            found.append((p, p + away))
        one, other = (np.concatenate(side) for side in zip(*found, strict=True))
        return pa.table({"a": group["id"].take(pa.array(one)), "b": group["id"].take(pa.array(other))})

    groups = max(1, members.count() // GROUP_ROWS)
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    split = members.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    split = split.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other"), "bundle": F.pmod(F.xxhash64("mark"), F.lit(groups))}
    )
    found = split.drop("n", "other").groupBy("bundle", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): documents linked, directly or through others, by a Jaccard similarity of at least ``percent``.

    The component is its smallest key. NULL and empty texts and those of white space have no shingles and are alone.
    Rows without a key are left out; rows that repeat a key count as that document, once for each row. Equal sets are
    joined first, and only one of them is compared.

    Documents that share a signature are first compared with one among them, the first in an order drawn once for all signatures. So the
    signatures of a large group name few pairs, and these join most near copies. Where that leaves documents of a signature in different components, all pairs between those components
    are compared too, so no link is lost."""
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col(key).isNotNull())
    sets = stored(shingle_sets(rows, "id", "text", width, percent), "sets")
    same = ["set_high", "set_low", "n_shingles"]
    equal = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    repeated = stored(equal.where("n > 1").drop("n"), "equal-sets")
    copies = stored(sets.drop("signatures", "sketch").join(repeated, same).where("id <> first").select("id", "first"), "copies")

    marks = sets.join(copies, "id", "left_anti").select("id", F.explode("signatures").alias("mark"))
    shared, crowd = [], []
    for i in range(PASSES):
        own = marks.where(F.pmod("mark", F.lit(PASSES)) == i)
        counted = own.groupBy("mark").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"))
        shared.append(stored(counted.where("a < b"), "shared"))
        many = shared[-1].where("n > 2").select("mark", "n")
        crowd.append(stored(own.join(F.broadcast(many) if many.count() <= BROADCAST_ROWS else many, "mark"), "crowded"))
    shared, crowd = reduce(DataFrame.union, shared), reduce(DataFrame.union, crowd)
    place = F.xxhash64("id")
    first = crowd.groupBy("mark").agg(F.min(place).alias("first"))
    leads = stored(crowd.join(first, "mark").where(place == F.col("first")).select("mark", F.col("id").alias("lead")).distinct(), "leads")
    led = crowd.join(leads, "mark").where("id <> lead")
    led = led.select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b"))
    pairs = shared.where("n = 2").select("a", "b").union(led).distinct()
    links = stored(verified(pairs, sets, rows, width, percent), "alike")
    found = stored(components(links), "components")

    member = crowd.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    member = stored(member.select("mark", "id", "n", "component").distinct(), "members")
    apart = member.groupBy("mark").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("mark")
    member = member.join(apart, "mark").join(sets.where("n_shingles > 0").select("id", "n_shingles", "sketch"), "id")
    rest = stored(pairs_apart(stored(member, "apart"), percent), "rest")
    more = stored(verified(rest, sets, rows, width, percent), "alike-rest")
    if not more.isEmpty():
        found = stored(components(links.union(more)), "components")

    own = sets.select("id", "n_shingles").join(copies, "id", "left").withColumn("node", F.coalesce("first", "id"))
    out = own.join(found, "node", "left")
    return out.select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "node").alias("component_id"))
