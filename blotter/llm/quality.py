"""Quality rules: repetition counts and divergence from reference distributions.

A language's reference is the mean character-class and common-word histogram of
its texts, over the whole corpus. A text is dropped when its Jensen-Shannon
distance from the nearest reference is large and it is long enough to judge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import with_results
from blotter.llm.hashing import window_hashes, word_hashes
from blotter.llm.main_text import STOP_WORDS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = re.compile(r"[\x20\x09-\x0D]")
SYMBOLS = re.compile(r"[#*$%&|<>]")
COMMON = {w.encode(): i for i, w in enumerate(sorted(STOP_WORDS))}
# Character classes: lower, upper, digit, white space, sentence marks, other ASCII, beyond ASCII.
CLASSES = np.full(256, 5)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[[9, 10, 11, 12, 13, 32]] = 0, 1, 2, 3
CLASSES[list(b".,;:!?'\"()-")] = 4
CLASSES[192:] = 6  # lead bytes; continuation bytes count for nothing
CLASSES[128:192] = 7
MIN_WORDS = 50
# Labelled texts that pass the counts: the distance with the smallest sum of both error rates, good texts dropped and bad ones kept.
MAX_DISTANCE = 0.215


def histograms(text: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shares of character classes, and of each common word and all other words."""
    chars = np.bincount(CLASSES[np.frombuffer(text.encode(), np.uint8)], minlength=8)[:7].astype(float)
    common = np.zeros(len(COMMON) + 1)
    for word in words:
        common[COMMON.get(word.lower().strip(".,;:!?").encode(), -1)] += 1
    return chars / max(chars.sum(), 1), common / max(common.sum(), 1)


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance with base-2 logarithms: 0 for equal, 1 for disjoint distributions."""
    m = (p + q) / 2

    def divergence(a):
        at = a > 0
        return float((a[at] * np.log2(a[at] / m[at])).sum())

    return float(np.sqrt(max(0.0, (divergence(p) + divergence(q)) / 2)))


def repeated_words(words: list[str]) -> int:
    """Words inside 3-word windows that occur at least twice."""
    windows = window_hashes(word_hashes(words), 3)
    if not len(windows):
        return 0
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[inverse] > 1
    covered = np.zeros(len(words), bool)
    for j in range(3):
        covered[j : j + len(windows)] |= twice
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def _sum_histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = np.zeros(8 + len(COMMON) + 1)
            for text in rows["text"]:
                words = WORD.findall(text)
                if len(words) >= MIN_WORDS:
                    total += np.concatenate([*histograms(text, words), [1]])
            yield pd.DataFrame({"lang": lang, "bin": np.arange(len(total)), "share": total})


def language_references(docs: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Mean histograms per language over every text with a known language and enough words."""
    known = docs.select("lang", "text").filter("lang is not null and text is not null")
    sums = known.mapInPandas(_sum_histograms, "lang string, bin int, share double").groupBy("lang", "bin").agg(F.sum("share").alias("s")).toPandas()
    references = []
    for _, rows in sums.groupby("lang"):
        total = rows.sort_values("bin")["s"].to_numpy()
        if total[-1]:
            mean = total[:-1] / total[-1]
            references.append((mean[:7], mean[7:]))
    return references


def _judge(batches: Iterator[pd.Series], references: list, max_distance: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch:
            text = text or ""
            words = WORD.findall(text)
            repeats = repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * repeats > 50 * len(words)
            distance = None
            if references and len(words) >= MIN_WORDS:
                chars, common = histograms(text, words)
                distance = min((js_distance(chars, c) + js_distance(common, w)) / 2 for c, w in references)
            kept = not failed and (distance is None or distance <= max_distance)
            chars_in_words = len(text) - len(SPACES.findall(text))
            rows.append((len(words), chars_in_words, len(SYMBOLS.findall(text)), repeated_lines(text), repeats, failed, kept, distance))
        yield pd.DataFrame(rows, columns=COLUMNS)


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]


def quality_verdicts(docs: DataFrame, references: list, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text); null texts have no words and fail.

    Without references only the counts decide.
    """
    return with_results(
        docs,
        ["doc_id"],
        "text",
        partial(_judge, references=references, max_distance=max_distance),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, distance double",
    )
