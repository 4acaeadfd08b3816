"""Token pieces against the ``tokenizers`` library. The texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from revlens.llm.packing import token_pieces


def test_pieces_equal_those_of_plain_ids(spark):
    rng = random.Random(1)
    parts = ["house", "'s", " ", "  ", "\n\n", "\t", "été", "12", "345", "...", "<|endoftext|>", "日本", " ", "😀", "I'll"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 5, 80, 4000]))) for _ in range(60)]
    texts += [None, "", " " * 2_000_000, "a" + "\n" * 300_000 + " b  c"]
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = set()
    for i, text in enumerate(texts):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        starts = [0, *range(first, len(ids), 1024)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            expected.add((i, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    found = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
