"""Contamination search: planted copies, and alignment against a plain table."""

import random

import numpy as np

from dispatchboard.llm.decontamination import align, find_contamination, most_score, rare_seeds, word_codes


def plain_score(document, item):
    previous, best = [0] * (len(document) + 1), 0
    for word in item:
        row = [0]
        for j, other in enumerate(document):
            row.append(max(0, previous[j] + (1 if word == other else -1), previous[j + 1] - 1, row[j] - 1))
        best, previous = max(best, *row), row
    return best


def test_alignment_matches_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        document, item = (rng.integers(0, 4, rng.integers(1, 30)).astype(np.uint32) for _ in range(2))
        score, first, end = align(document, item)
        assert score == plain_score(document, item) <= most_score(document, item)
        if score:
            assert plain_score(document[first:end], item) == score


def test_planted_copies_are_found_and_clean_text_is_not(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]

    def passage(n):
        return [*rng.choices(vocabulary, k=n), "one", "of", "the"]

    items = {i: passage(40) for i in range(12)}
    rows, want = [], set()
    for doc in range(300):
        words = passage(100) + passage(50)
        kind = doc % 6
        if kind < 2:
            item = rng.randrange(11)
            copy = [w if kind == 0 or k % 8 else "edited" for k, w in enumerate(items[item])]
            words[70:70] = copy
            want.add((doc, item))
        rows.append((doc, " ".join(words).title() + ".", 0.0))
    for doc in range(300, 700):  # one item copied into most documents
        rows.append((doc, " ".join(passage(10) + items[11]), 0.0))
        want.add((doc, 11))
    rows += [(700, None, 0.0), (701, "", 0.0), (702, "one of the", 0.0), (703, " ".join(passage(40000) + items[3]), 0.0)]
    want.add((703, 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    bench = [(i, ", ".join(w)) for i, w in items.items()]
    bench += [bench[0], (90, None), (91, "short"), (92, "")]
    got = find_contamination(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert len(got) == len(want)
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_many_copies_of_one_edited_passage(spark):
    item = [f"w{i}" for i in range(40)]
    edited = [w if i % 5 else "edited" for i, w in enumerate(item)]
    docs = [(0, " ".join(["start", *item]))] + [(i, " ".join([f"start{i}", *edited])) for i in range(1, 16)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(16))


def test_phrases_of_all_texts_make_no_pairs(spark):
    """Seed 0 is in every item and document; each item has five of its own."""
    seeds = spark.createDataFrame([(i, s) for i in range(20) for s in (0, *range(10 * i + 1, 10 * i + 6))], "item_id long, seed long")
    places = spark.createDataFrame([(d, s) for d in range(50) for s in (0, *(range(11, 16) if d == 3 else ()), *((24,) if d == 4 else ()))], "row long, seed long")
    kept = {tuple(r) for r in rare_seeds(seeds, places, 0.34).collect()}
    assert kept == {(1, s) for s in range(11, 16)} | {(2, 24)}


def test_edited_copies_that_full_alignment_finds(spark):
    """Copies with random changes, gaps and insertions; the search finds nearly all that reach the least score."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = {i: rng.choices(vocabulary, k=40) for i in range(20)}
    docs, want = [], set()
    for doc in range(400):
        item = rng.randrange(20)
        rate, copy = rng.choice([0.1, 0.2, 0.3]), []
        for word in items[item]:
            edit = rng.choice(["change", "gap", "insertion"]) if rng.random() < rate else None
            copy += {"change": ["new"], "gap": [], "insertion": [word, "new"], None: [word]}[edit]
        text = " ".join([*rng.choices(vocabulary, k=30), *copy, *rng.choices(vocabulary, k=30)])
        docs.append((doc, text))
        if align(word_codes(text), word_codes(" ".join(items[item])))[0] >= 20:
            want.add((doc, item))
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert got <= want and len(got) > 0.98 * len(want) > 200


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text that stands alone")], "doc_id long, text string")
    bench = docs.withColumnRenamed("doc_id", "item_id")
    assert find_contamination(docs, bench.limit(0)).count() == 0
    assert find_contamination(docs.limit(0), bench).count() == 0
    assert find_contamination(docs, bench).count() == 1
