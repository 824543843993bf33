"""The filter of fixed size over 64-bit hashes."""

import numpy as np

from dispatchboard.llm.hash_filter import hash_filter, may_hold


def test_holds_every_hash_and_few_others(spark):
    codes = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    taken = hash_filter(spark.createDataFrame([(int(c),) for c in codes[:5000]], "hash long"))
    assert may_hold(taken, codes[:5000]).all()
    assert may_hold(taken, codes[5000:]).mean() < 0.001
    assert not may_hold(hash_filter(spark.createDataFrame([], "hash long")), codes).any()
