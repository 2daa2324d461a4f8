"""Sketches of shingle sets never rule out a pair that is similar enough."""

from __future__ import annotations

import numpy as np
import pandas as pd

from blotter.llm import near_duplicates as N


def test_fine_sketches_differ_in_no_more_bits_than_the_sets(spark):
    """Also where one set is just over a power of two, so that its sketch is twice as long."""
    rng = np.random.default_rng(3)
    rows, differing = [], []
    for size in (1, 60, 64, 65, 1000, 1024, 1030, 5000):
        for changed in (0, 1, size // 10, size // 2):
            common = rng.integers(0, 2**63, size, dtype=np.uint64)
            own, other = (np.concatenate([common[changed // 2 :], rng.integers(0, 2**63, n, dtype=np.uint64)]) for n in (0, changed))
            rows.append(([int(v) for v in N.fine_sketch(own)], [int(v) for v in N.fine_sketch(other)]))
            differing.append(changed)
    found = [r[0] for r in spark.createDataFrame(rows, "x array<long>, y array<long>").coalesce(1).select(N.fine_difference("x", "y")).collect()]
    assert len({len(x) != len(y) for x, y in rows}) == 2
    assert all(bits <= n for bits, n in zip(found, differing))
    # With a bucket for each shingle of the smaller set, few differences of half as many shingles fall together.
    assert all(bits > 0.5 * n for bits, n in zip(found, differing) if n >= 100)


def test_large_sets_carry_a_sketch_that_grows_with_them():
    texts = pd.Series([" ".join(f"w{i}" for i in range(n)) for n in (100, 3000)])
    (signed,) = N._sign(iter([texts]), 5, 80)
    assert signed["fine"][0] is None
    assert len(signed["fine"][1]) > N.SKETCH_LONGS


def test_ranges_hold_every_signature_once_and_equal_ones_meet_in_one():
    """Signatures are grouped range by range, so an equal one elsewhere would be missed."""
    texts = pd.Series([" ".join(f"w{i}" for i in range(n, 900)) for n in (0, 1)] + [None])
    (signed,) = N._sign(iter([texts]), 5, 80)
    found = []
    for row, text in zip(signed[N.RANGE_COLUMNS].itertuples(index=False), texts[:2]):
        own = N.signatures(N.shingle_set(text, 5), 80)
        assert np.concatenate(list(row)).view(np.uint64).tolist() == own.tolist()
        assert max(map(len, row)) < len(own) / 4
        found.append([set(part.tolist()) for part in row])
    assert sum(len(a & b) for a, b in zip(*found)) == len(set.union(*found[0]) & set.union(*found[1])) > 0
    assert signed[N.RANGE_COLUMNS].iloc[2].isna().all()
