"""Groups spelling variants of the words of a corpus: words one edit apart, by asymmetric q-chunks.

Of two words that differ by one inserted, deleted or replaced character, the
longer one contributes two disjoint chunks, its two halves. One edit leaves one
of them whole, so the other word holds it among its positional grams, at the
same place or, after the edit, shifted by the difference in length. Only grams
where a chunk can stand are written out.

Many words can share a half. There a pair must also agree in the rest of the
word once one character is left out of it, which keeps every pair one edit
apart and brings only those together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import small
from blotter.sources.packaging import ship_package
from blotter.sources.storage import Scratch

WORD = re.compile("[A-Za-zÀ-ÿ]+")
# Words that a task counts before it hands them on.
COUNTED_WORDS = 100_000
# Grams of one kind that are compared directly.
CROWDED = 200


def _count_words(batches: Iterator[pd.DataFrame], min_length: int) -> Iterator[pd.DataFrame]:
    found: Counter[str] = Counter()

    def rows() -> pd.DataFrame:
        kept = [(word, n) for word, n in found.items() if len(word) >= min_length]
        return pd.DataFrame(kept, columns=["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            # Encoded, only A-Z have a lower case.
            found.update(WORD.findall((text or "").encode().lower().decode()))
            if len(found) >= COUNTED_WORDS:
                yield rows()
                found.clear()
    yield rows()


def frequent_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) for the words of ``docs`` (text) with that many characters and occurrences at least.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _count_words(batches, min_length)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _pieces(length: Column) -> Column:
    """Both halves of a word as chunks of a word of ``length`` characters: key and rest.

    ``word`` itself may be one character shorter. The key tells the chunk, its
    place and ``length``; the rest is what the edit may have changed.
    """
    half = F.floor(length / 2)
    start = F.struct(
        F.xxhash64(length, F.lit("start"), F.substring("word", F.lit(1), half)).alias("key"),
        F.substring("word", half + 1, F.length("word")).alias("rest"),
    )
    end = F.struct(
        F.xxhash64(length, F.lit("end"), F.substring("word", F.length("word") - half + 1, half)).alias("key"),
        F.substring("word", F.lit(1), F.length("word") - half).alias("rest"),
    )
    return F.array(start, end)


def _with_one_left_out(rest: Column) -> Column:
    """Hashes of ``rest`` and of all it becomes when one character is left out."""
    left_out = F.transform(F.sequence(F.lit(1), F.length(rest)), lambda i: F.concat(F.substring(rest, F.lit(1), i - 1), F.substring(rest, i + 1, F.length(rest))))
    return F.transform(F.array_distinct(F.array_append(left_out, rest)), lambda x: F.xxhash64(x))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of ``words`` (word) exactly one edit apart, each pair both ways round.

    An edit inserts, deletes or replaces one character. Words have two characters or more.
    """
    size = F.length("word")
    chunks = words.select("word", F.inline(_pieces(size)))
    grams = words.select("word", F.explode(F.array(size, size + 1)).alias("length")).select("word", F.inline(_pieces(F.col("length"))))
    crowded = grams.groupBy("key").count().filter(F.col("count") > CROWDED).select("key")
    crowded = small(crowded)

    # Of two words as long as each other, the later one counts as the longer.
    one_edit = F.expr("(length(l.word) > length(r.word) or l.word > r.word) and levenshtein(l.word, r.word, 1) = 1")

    def pairs(long_side: DataFrame, short_side: DataFrame, on: list[str]) -> DataFrame:
        same = [F.col(f"l.{name}") == F.col(f"r.{name}") for name in on]
        return long_side.alias("l").join(short_side.alias("r"), [*same, one_edit]).select(F.col("l.word").alias("word"), F.col("r.word").alias("near"))

    def spread(side: DataFrame) -> DataFrame:
        return side.join(crowded, "key", "left_semi").select("word", "key", F.explode(_with_one_left_out(F.col("rest"))).alias("part"))

    few = pairs(chunks.join(crowded, "key", "left_anti"), grams.join(crowded, "key", "left_anti"), ["key"])
    found = few.union(pairs(spread(chunks), spread(grams), ["key", "part"])).distinct()
    return found.union(found.select("near", "word"))


def spelling_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per row of ``words`` (word, n), distinct words with their counts: word, form, root, n, n_near, form_n.

    n_near counts the words one edit away. ``form`` is the most frequent of them
    (of equals the first in code-point order), if it occurs at least ``ratio``
    times as often as the word; it is null otherwise, and so is form_n, its
    count. ``root`` follows forms to the last and is the word itself without one.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.keep(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The largest count first, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    chosen = scratch.keep(near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "near")
    rows = words.join(chosen, "word", "left")
    has_form = -F.col("best.minus_n") >= ratio * F.col("n")
    rows = scratch.keep(
        rows.select(
            "word",
            F.when(has_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    scratch.drop("words", "near")
    # Counts grow at every step, so a chain is short; each pass doubles how far a word looks.
    roots = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    turn = 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        looked = scratch.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), f"roots_{turn}")
        roots, turn = looked.select("word", "root"), turn + 1
        if looked.filter("moved").isEmpty():
            return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
