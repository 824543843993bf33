"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dispatchboard.llm import simhash
from dispatchboard.llm.simhash import near_duplicate_groups, near_links


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def plain_components(prints, max_bits=3):
    least = dict(prints)
    ids = {p: min(i for i, q in prints if q == p) for _, p in prints}
    changed = True
    while changed:
        changed = False
        for p in ids:
            for q in ids:
                if ((p ^ q) & (2**64 - 1)).bit_count() <= max_bits and ids[q] < ids[p]:
                    ids[p], changed = ids[q], True
    return {(i, p): ids[p] for i, p in prints} if least else {}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "GAMMA", "déjà", "Él", "row", "of", "the", "Zeta", "omega"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 300]))) for _ in range(60)]
    texts += [t + " tail" for t in texts[:30]] + [None, "", " \t\n", texts[3], texts[3], "two words", "x " * 70000]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(3, texts[3], "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    want = plain_components(prints)
    assert sorted(got) == sorted((i, p, want[i, p]) for i, p in prints)


@pytest.mark.parametrize("block_rows", [4, 2048])
def test_crowded_keys_keep_every_link(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    near = {0}
    for _ in range(120):  # a chain of fingerprints, each a few bits from an earlier one
        base = int(rng.choice(sorted(near)))
        near.add(base ^ sum(1 << int(b) for b in rng.choice(40, rng.integers(1, 6), replace=False)))
    prints = sorted(near)
    docs = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for row in near_links(docs).collect():
        assert ((row.a ^ row.b) & (2**64 - 1)).bit_count() <= 64
        parent[max(root(row.a), root(row.b))] = min(root(row.a), root(row.b))
    want = plain_components([(p, p) for p in prints])
    assert {p: root(p) for p in prints} == {p: want[p, p] for p in prints}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
