"""Finds benchmark passages in documents by winnowed fingerprints.

Of each run of ``window - gram + 1`` consecutive word grams the smallest hash is
kept, on both sides alike, so any span of ``window`` shared words shares a
fingerprint. Documents and items that share one are then compared word by word.
Items shorter than a window are looked up by one hash of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import with_results, without_ids
from blotter.llm.hashing import WordHashes, terms, window_hashes
from blotter.operators.joins import small
from blotter.sources.packaging import ship_package
from blotter.sources.storage import Scratch

# ASCII letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Fingerprints of documents are first looked up by their last bits. The table of those bits
# has this fixed size, however many items there are.
FILTER_BITS = 20


def words(text: str | None) -> list[str]:
    return [term.decode() for term in terms(text)]


def fingerprints(hashes: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Smallest gram hash of every window of words, once for each run of windows that share it."""
    smallest = window_hashes(hashes, gram)
    run = window - gram + 1
    if len(smallest) < run:
        return np.empty(0, np.uint64)
    covered = 1
    while covered < run:  # each step compares with a place up to ``covered`` further on
        step = min(covered, run - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    return smallest[np.append(True, smallest[1:] != smallest[:-1])]


def _item_prints(batches: Iterator[pd.DataFrame], gram: int, window: int) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    for batch in batches:
        for item, text in zip(batch["item"], batch["text"]):
            hashes = known.of(terms(text))
            n = len(hashes)
            found = fingerprints(hashes, gram, window) if n >= window else window_hashes(hashes, n) if n else hashes
            yield pd.DataFrame({"print": found.view(np.int64), "item": item, "short": n if n < window else 0})


def _document_prints(batches: Iterator[pd.DataFrame], gram: int, window: int, short: list[int], wanted: np.ndarray) -> Iterator[pd.DataFrame]:
    """Fingerprints whose last bits are among ``wanted``, with those of shorter items' length."""
    known, mask = WordHashes(), np.uint64(len(wanted) - 1)
    for batch in batches:
        found, sizes = [], []
        for text in batch["text"]:
            hashes = known.of(terms(text))
            own = np.concatenate([fingerprints(hashes, gram, window), *(window_hashes(hashes, n) for n in short)])
            found.append(np.unique(own[wanted[own & mask]]))
            sizes.append(len(found[-1]))
        prints = np.concatenate([np.empty(0, np.uint64), *found])
        yield pd.DataFrame({"print": prints.view(np.int64), "text_key": batch["text_key"].repeat(sizes).to_numpy()})


def hit_words(text: np.ndarray, items: list[tuple[str, np.ndarray]], window: int) -> tuple[int, list[str]]:
    """How many words lie in an occurrence of an item's window, and the items that occur; words come as hashes."""
    hit, found = np.zeros(len(text) + 1, np.int64), set()
    for item, own in items:
        width = min(window, len(own))
        starts = np.flatnonzero(np.isin(window_hashes(text, width), window_hashes(own, width))) if width else []
        if len(starts):
            found.add(item)
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + width, -1)
    return int((np.cumsum(hit[:-1]) > 0).sum()), sorted(found)


def _extend(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    for batch in batches:
        rows = []
        for text, items in zip(batch["text"], batch["items"]):
            own = [] if items is None else [(i["item_id"], known.of(terms(i["text"]))) for i in items]
            rows.append(hit_words(known.of(terms(text)), own, window) if own else (0, []))
        yield pd.DataFrame(rows, columns=["n_hit", "items"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, items (ids, as text, of items with a window in the text).

    A window is ``window`` consecutive words of an item, or a whole shorter
    item. Null texts have no words, wordless items no window, and an empty
    benchmark hits nothing. Repeated rows each return a row; items that share
    an id count once. An item without id is listed as ``null``.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "benchmark_hits")
    # Ids stay text from here on, so that no number is rounded.
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").distinct()
    items = scratch.keep(items.withColumn("item", F.xxhash64("item_id", "text")), "items")
    item_prints = items.select("item", "text").mapInPandas(partial(_item_prints, gram=gram, window=window), "print long, item long, short int")
    item_prints = scratch.keep(item_prints, "item_prints")
    short = [r[0] for r in item_prints.select("short").distinct().collect() if r[0]]  # below ``window`` values
    wanted = np.zeros(1 << FILTER_BITS, bool)
    last_bits = F.col("print").bitwiseAND(F.lit(len(wanted) - 1)).cast("int")
    wanted[item_prints.select(last_bits.alias("bits")).distinct().toPandas()["bits"].to_numpy(int)] = True

    keyed = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key"))
    prints = keyed.filter("text is not null").select("text_key", "text").mapInPandas(
        partial(_document_prints, gram=gram, window=window, short=short, wanted=wanted), "print long, text_key binary"
    )
    shared = prints.join(small(item_prints.select("print", "item")), "print").select("text_key", "item").distinct()
    pairs = shared.join(items, "item").select("text_key", F.struct("item_id", "text").alias("item"))
    candidates = scratch.keep(pairs.groupBy("text_key").agg(F.collect_list("item").alias("items")), "candidates")
    joined = keyed.join(candidates, "text_key", "left")
    # Only texts with candidates are looked at again.
    pair = F.struct(F.when(F.col("items").isNotNull(), F.col("text")).alias("text"), "items").alias("pair")
    counted = joined.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"), pair)
    return with_results(counted, ["doc_id", "n_words"], "pair", partial(_extend, window=window), "n_hit long, items array<string>")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; rows without an id stay."""
    return without_ids(docs, benchmark_hits(docs, benchmark, window).filter("n_hit > 0"))
