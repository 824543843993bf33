"""Packing: every id lies in one piece, sequences are gapless, padding is small."""

import os
import random
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from dispatchboard.llm.packing import best_fill, pack, sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_best_fill_matches_all_subsets():
    rng = random.Random(1)
    for _ in range(200):
        items = [rng.randrange(1, 40) for _ in range(rng.randrange(1, 9))]
        room = rng.randrange(60)
        counts = {n: items.count(n) for n in items}
        chosen = best_fill(counts, room)
        assert all(counts[n] >= k for n, k in chosen.items())
        sums = {sum(c) for k in range(len(items) + 1) for c in combinations(items, k)}
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("kind", ["mixed", "equal", "odd"])
def test_round_trip(spark, kind):
    rng = random.Random(3)
    words = ["alpha", "béta", "gamma,", "  two", "\n\n", "it's", "42", "日本", "<|endoftext|>", "\t", "x\0y"]
    if kind == "mixed":
        texts = [" ".join(rng.choices(words, k=int(rng.expovariate(0.02)))) for _ in range(300)] + [" ".join(words * 900)]
    elif kind == "equal":  # two of these never fit into one sequence
        texts = ["gamma " * 70] * 200
    else:
        texts = [None, "", " ", "   ", "one", "one"]
    rows = [(i if i % 50 else 0, text, "clash") for i, text in enumerate(texts)]
    packed, ids = pack(spark.createDataFrame(rows, "doc_id long, text string, offset string"), PATH, capacity=128, slack=1)
    pieces = packed.collect()
    plain = Tokenizer.from_file(PATH)
    want = [(i, [*plain.encode(text or "", add_special_tokens=False).ids, 1]) for i, text, _ in rows]
    by_sequence, streams = defaultdict(list), {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(packed, ids).collect()}
    found = defaultdict(list)
    for p in pieces:
        part = streams[p.sequence_id][p.offset : p.offset + p.length]
        assert crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32
        by_sequence[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id, p.doc_tokens, p.start].append(part)
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert sum(len(i) for _, i in want) == sum(p.length for p in pieces)
    if kind == "mixed":
        text = {i: t for i, t in want if i}
        for (doc, total, start), parts in found.items():
            if doc:
                assert total == len(text[doc]) and parts == [text[doc][start : start + len(parts[0])]]
    padding = 128 * len(by_sequence) - sum(p.length for p in pieces)
    assert padding < 128 + len(by_sequence)


def test_empty_table(spark):
    packed, ids = pack(spark.createDataFrame([], "doc_id long, text string"), PATH)
    assert packed.count() == 0 and sequences(packed, ids).count() == 0
