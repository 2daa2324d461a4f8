"""Finds licence notices, headers and texts: passages compared with templates by Dice coefficient.

Text is normalised to words; two texts are as similar as twice their common
word bigrams over the sum of their bigrams. A passage is any run of sentences
and lines. A template is only compared with passages whose size and common
bigrams let the coefficient reach the threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

from blotter.llm.columns import with_results
from blotter.llm.license_texts import LONG_TEXTS

# Short notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
FIELDS = ("license", "score", "passage")
WORD = re.compile(r"[^\W_]+")
# Up to the end of a sentence or line.
SENTENCE = re.compile(r"[^\n]+?(?:[.!?:;](?=\s)|(?=\n)|\Z)")


def bigrams(words: list[str]) -> Counter:
    return Counter(zip(["", *words], [*words, ""]))


def dice(a: Counter, b: Counter) -> float:
    return 2 * sum((a & b).values()) / max(a.total() + b.total(), 1)


TEMPLATES = [(name, bigrams(WORD.findall(text.lower()))) for name, text in NOTICES + LONG_TEXTS]
KNOWN = frozenset(pair for _, template in TEMPLATES for pair in template)


def similar_runs(sentences: list[list[str]], template: Counter, threshold: float) -> Iterator[tuple[float, int, int]]:
    """(coefficient, first, end) of the runs of sentences that reach the threshold."""
    words = [w for sentence in sentences for w in sentence]
    starts = [0, *accumulate(map(len, sentences))]
    common = [0, *accumulate(pair in template for pair in zip(words, [*words[1:], ""]))]
    size, low = template.total(), threshold / (2 - threshold)
    for first in range(len(sentences)):
        # A run without a common bigram up to its second sentence is better without its first.
        if common[starts[first + 1]] == common[starts[first]]:
            continue
        for end in range(first + 1, len(sentences) + 1):
            own = starts[end] - starts[first] + 1
            if own * low > size:
                break
            # Both edges may match too.
            if own >= low * size and 2 * (common[starts[end]] - common[starts[first]] + 2) >= threshold * (own + size):
                score = dice(bigrams(words[starts[first] : starts[end]]), template)
                if score >= threshold:
                    yield score, first, end


def find_licenses(text: str | None, threshold: float) -> list[tuple[str, float, str]]:
    """(licence, coefficient, passage) of each licence's best passage; a passage counts for its best licence only."""
    words = WORD.findall((text or "").lower())
    held = KNOWN.intersection(zip(words, words[1:]))
    low = threshold / (2 - threshold)
    near = [(name, t) for name, t in TEMPLATES if sum(n for pair, n in t.items() if pair in held or "" in pair) >= low * t.total()]
    if not near:
        return []
    spans = [(m.span(), found) for m in SENTENCE.finditer(text) if (found := WORD.findall(m[0].lower()))]
    sentences = [found for _, found in spans]
    runs = [(-score, first, end, name) for name, t in near for score, first, end in similar_runs(sentences, t, threshold)]
    taken = bytearray(len(spans))
    best: dict[str, tuple[float, str]] = {}
    for score, first, end, name in sorted(runs):
        if not any(taken[first:end]):
            taken[first:end] = b"\1" * (end - first)
            best.setdefault(name, (-score, text[spans[first][0][0] : spans[end - 1][0][1]].strip()))
    return [(name, *found) for name, found in sorted(best.items())]


def _scan(batches: Iterator[pd.Series], threshold: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"found": [[dict(zip(FIELDS, f)) for f in find_licenses(text, threshold)] for text in batch]})


def license_notices(docs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """doc_id, license, score and passage for each licence noticed in a row of ``docs``; null texts have none."""
    schema = "found array<struct<license string, score double, passage string>>"
    return with_results(docs, ["doc_id"], "text", partial(_scan, threshold=threshold), schema).selectExpr("doc_id", "inline(found)")
