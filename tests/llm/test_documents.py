"""Similar texts against exact sets, packing, and the whole corpus pipeline. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline
import revlens.llm.similar_texts as module
from revlens.llm.packing import pack
from revlens.llm.similar_texts import similar_texts


def made_up(n=60):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 12, 60, 200]))) for _ in range(n)]
    for t in texts[:20]:
        own = t.split()
        for _ in range(3):
            own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    return [*texts, texts[1].upper(), "", None, " \n", "one", "one", "one two"]


def sets(text, width):
    own = (text or "").lower().split()
    return {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()


def test_components_equal_those_of_exact_sets(spark):
    texts = made_up()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for width, percent in ((3, 90), (5, 80)):
        own = [sets(t, width) for t in texts]
        label = list(range(len(texts)))
        for _ in texts:
            before = list(label)
            for i, a in enumerate(own):
                for j, b in enumerate(own[:i]):
                    if a and b and 100 * len(a & b) >= percent * len(a | b):
                        label[i] = label[j] = min(label[i], label[j])
            if before == label:
                break
        found = similar_texts(table, width=width, percent=percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), label[i]) for i, s in enumerate(own)}


def test_links_within_a_dense_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_ROWS", 40)  # so that signatures are split
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = []
    for _ in range(200):
        own = list(base)
        for _ in range(rng.choice([1, 2, 3, 3, 9])):
            own[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    own, label = [sets(t, 3) for t in texts], list(range(len(texts)))
    for i, a in enumerate(own):
        for j in range(i):
            if 100 * len(a & own[j]) >= 90 * len(a | own[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in similar_texts(table, width=3, percent=90).collect()} == dict(enumerate(label))


def test_compared_pairs_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    compared = []
    verified = module.verified
    monkeypatch.setattr(module, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    rng = random.Random(4)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(400):
        own = list(base)
        for _ in range(2):
            own[rng.randrange(300)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    counts = []
    for n in (100, 400):
        compared.clear()
        table = spark.createDataFrame(list(enumerate(texts[:n])), "doc_id long, text string")
        assert {r["component_id"] for r in similar_texts(table).collect()} == {0}
        counts.append(sum(compared))
    assert counts[1] < 6 * counts[0], counts


def best_fit(lengths, capacity):
    """How many sequences plain best-fit by falling length needs."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [f for f in free if f >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else capacity) - n)
    return len(free)


def test_packed_sequences_have_no_gaps(spark):
    rng = random.Random(2)
    lengths = [rng.choice([100, 90, 51, 50, 34, 7, 1, rng.randint(1, 100)]) for _ in range(500)]
    packed = pack(spark.createDataFrame([(n,) for n in lengths], "length int").repartition(3), capacity=100).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in by_sequence.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 100
    assert sorted(r["length"] for r in packed) == sorted(lengths)
    assert len(by_sequence) <= best_fit(lengths, 100) + 1


def test_pipeline_keeps_clean_documents_once_or_more(spark, tmp_path):
    rows = [(i, t, "en", f"s{i % 3}", 1) for i, t in enumerate(made_up(20))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in similar_texts(table).where("doc_id = component_id and n_shingles > 0").collect()}
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == kept


def test_unlike_sets_share_almost_no_signature():
    rng = np.random.default_rng(1)
    for size in (12, 30, 60, 150):
        shared = Counter()
        for _ in range(2000):
            shared.update(module.signatures(np.sort(rng.integers(0, 2**63, size, dtype=np.uint64)), 80).tolist())
        assert sum(n * (n - 1) // 2 for n in shared.values()) < 0.001 * 2000**2 / 2


def test_alike_sets_share_a_signature():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        percent, size = int(rng.choice([80, 90])), int(rng.integers(4, 200))
        every = rng.integers(0, 2**63, size, dtype=np.uint64)
        both = -(-percent * size // 100)
        cut = int(rng.integers(both, size + 1))  # all have the first ones in common, and the rest is dealt to either
        one, other = np.sort(every[:cut]), np.sort(np.concatenate([every[:both], every[cut:]]))
        assert len(np.intersect1d(module.signatures(one, percent), module.signatures(other, percent)))
