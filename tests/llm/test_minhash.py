"""Groups by shared wording against a comparison of all pairs."""

import random

import numpy as np
import pytest

from dispatchboard.llm import minhash
from dispatchboard.llm.minhash import near_duplicate_sets, shingles, signature


def plain_groups(rows, percent=85):
    """(doc_id, size, least id reached) of each row, from sets of word tuples."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and least[b] < least[a] and 100 * len(one & other) >= percent * len(one | other):
                    least[a], changed = least[b], True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, least, strict=True))


@pytest.mark.parametrize("blocks", [(1 << 12, 1 << 19), (4, 300)])
def test_groups_match_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(minhash, "BLOCK_SETS", blocks[0])
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", blocks[1])
    rng = random.Random(2)
    words = [f"w{n}" for n in range(500)] + ["Déjà", "ÉL", "a-b"]
    base = rng.choices(words, k=120)
    texts = []
    for _ in range(70):  # copies of one text with a few changed words, near the limit on both sides
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [None, "", " \t\n", None, "One two", "one TWO", "one two three", "a b c d e", " ".join(base).upper(), "x y " * 40_000, " ".join(rng.choices(words, k=300))]
    rows = [(1000 - i, text) for i, text in enumerate(texts)] + [(1000, texts[0])]
    docs = spark.createDataFrame([(i, text, 7) for i, text in rows], "doc_id long, text string, row int")
    assert sorted(map(tuple, near_duplicate_sets(docs).collect())) == plain_groups(rows)


def test_signature_estimates_similarity():
    """Registers agree as often as the similarity says, with less spread than independent ones."""
    rng, found = np.random.default_rng(3), []
    for _ in range(300):
        codes = rng.integers(0, 2**63, 60).astype(np.uint64)
        found.append((signature(codes[:48]) == signature(codes[12:])).mean())
    assert abs(np.mean(found) - 0.6) < 0.01
    assert np.var(found) < 0.8 * 0.6 * 0.4 / minhash.REGISTERS


def test_shingles_and_empty_table(spark):
    assert len(shingles(b"a b c d e f")) == 2 and len(shingles(b"a b")) == 1 and len(shingles(None)) == 0
    assert near_duplicate_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
