"""Texts pass through workers in bounded runs; sketches never rule out a similar pair."""

from __future__ import annotations

import numpy as np
import pandas as pd

from blotter.llm import columns, near_duplicates


def test_pieces_keep_every_text_in_order(monkeypatch):
    monkeypatch.setattr(columns, "PIECE_CHARS", 10)
    texts = ["a" * 4, None, "", "b" * 50, "c", "d" * 9, None]
    found = list(columns.pieces(iter([pd.Series(texts, dtype=object), pd.Series([], dtype=object)])))
    assert [t for piece in found for t in piece] == texts
    assert len(found) > 2 and all(list(p.index) == list(range(len(p))) for p in found)


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    random = np.random.default_rng(5)
    for size in (1, 7, 300, 5000):
        left = random.integers(0, 2**63, size, dtype=np.uint64)
        right = np.concatenate([left[size // 5 :], random.integers(0, 2**63, size // 7, dtype=np.uint64)])
        if len(right):
            differing = near_duplicates.sketch(left) ^ near_duplicates.sketch(right)
            assert sum(int(x).bit_count() for x in differing.view(np.uint64)) <= size // 5 + size // 7
