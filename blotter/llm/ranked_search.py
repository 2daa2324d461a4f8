"""Ranked search of a whole corpus by pipelined term partitioning.

The query terms are dealt to a few owners, the rarest terms to the first one.
Items travel in bundles, one bundle for each block of documents, and carry a
sparse accumulator of scores per item. At each owner a cogroup brings the
bundle together with the owner's postings in that block, and their integer
contributions are added. After the last owner each block names its best
documents, and the best of those are the result.

Rare terms come first because they weigh most: before a bundle moves on,
documents are left out that could not reach the block's best any more, even if
they held every term still to come. That bound is exact, so no result is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.hashing import terms
from blotter.sources.packaging import ship_package
from blotter.sources.storage import Scratch

BLOCK_DOCS = 4096
BUNDLE_ITEMS = 128
# A term belongs to the first owner whose share of documents it doesn't exceed.
OWNER_SHARES = (1 / 512, 1 / 64, 1 / 8, 1)
# Query terms that a scan looks for directly, some 50 MB at most; beyond that it indexes every term.
SCAN_TERMS = 500_000
# A contribution stays below the term's weight times this.
TOP_CONTRIBUTION = 1_000_000
NO_ID = -(2**63)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_terms(text: Column) -> Column:
    """``terms`` as a column expression."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN_TERMS), lambda t: t != "")


def _index(batches: Iterator[pd.DataFrame], wanted: set[bytes] | None) -> Iterator[pd.DataFrame]:
    """Postings of each block of documents; the row without a term lists its documents and their lengths."""
    block = TaskContext.get().partitionId() << 32
    ids: list[int] = []
    lengths: list[int] = []
    postings: dict[bytes, tuple[list[int], list[int]]] = {}

    def rows() -> pd.DataFrame:
        of_terms = [(np.array(places, np.int32), np.array(counts, np.int32)) for places, counts in postings.values()]
        places, counts = zip((np.arange(len(ids), dtype=np.int32), np.array(lengths, np.int32)), *of_terms)
        names = [None, *(term.decode() for term in postings)]
        return pd.DataFrame({"block": block, "term": names, "ids": [np.array(ids, np.int64), *[None] * len(postings)], "places": places, "counts": counts})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = terms(text)
            if not words:
                continue
            found = Counter(words)
            for term in found if wanted is None else found.keys() & wanted:
                places, counts = postings.setdefault(term, ([], []))
                places.append(len(ids))
                counts.append(found[term])
            ids.append(doc_id)
            lengths.append(len(words))
            if len(ids) == BLOCK_DOCS:
                yield rows()
                block += 1
                ids, lengths, postings = [], [], {}
    if ids:
        yield rows()


def _still_possible(scores: np.ndarray, ids: np.ndarray, to_come: int, top: int) -> np.ndarray:
    """Places that can be among the ``top`` best once up to ``to_come`` points are added."""
    met = np.flatnonzero(scores)
    if len(met) <= top:
        return met
    if not to_come:
        return met[np.lexsort((ids[met], -scores[met]))[:top]]
    limit = np.partition(scores[met], len(met) - top)[len(met) - top]
    return met[scores[met] + to_come >= limit]


def _visit_owner(bundle: pd.DataFrame, postings: pd.DataFrame, owner: int, top: int) -> pd.DataFrame:
    """Add one owner's contributions to the accumulators that a bundle carries for one block.

    A document left out earlier may come back with a part of its score. It could
    not reach the block's best even with all of it, so that changes no result.
    """
    if bundle.empty:
        return bundle
    own = bundle.iloc[0]
    items, ids, norms = own["items"], own["ids"], own["norms"]
    scores = np.zeros((len(items), len(ids)), np.int64)
    scores[own["slots"], own["places"]] = own["scores"]
    for asking, weight, places, counts in zip(postings["asking"], postings["weight"], postings["places"], postings["counts"]):
        counts = counts.astype(np.int64)
        points = weight * (1_000_000_000 * counts // (1000 * counts + 20 * norms[places]))
        for slot in np.searchsorted(items, asking):
            scores[slot, places] += points
    to_come = own["left"].reshape(len(items), -1)[:, owner] * TOP_CONTRIBUTION
    kept = [_still_possible(scores[slot], ids, int(to_come[slot]), top) for slot in range(len(items))]
    slots, places = np.repeat(np.arange(len(items)), [len(k) for k in kept]), np.concatenate(kept)
    return bundle.assign(slots=[slots.astype(np.int32)], places=[places.astype(np.int32)], scores=[scores[slots, places]])


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best rows of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, the highest score first and
    equal ones by ascending doc_id; only scores above 0 count. An item's score
    for a document adds, for each distinct term, weight * (10^9 tf div (1000 tf
    + 20 m)), where m is the document's length in terms, as a percentage of the
    mean, halved and raised by 50; a term's weight is floor(1000 ln((2N + 2) /
    (2 df + 1))) for df of N documents.

    Null or empty texts have no terms: such documents count nowhere, and such
    items return no row. Item rows with equal ids, null included, are one item.
    Repeated documents each take a rank of their own, and a null doc_id comes
    before all others. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "ranked_search")
    asked = scratch.keep(
        items.select("item_id", F.xxhash64("item_id").alias("item"), F.explode(text_terms(F.col("text"))).alias("term")).distinct(), "asked"
    )
    distinct_terms = [r["term"].encode() for r in asked.select("term").distinct().limit(SCAN_TERMS + 1).collect()]
    wanted = set(distinct_terms) if len(distinct_terms) <= SCAN_TERMS else None
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    index = scratch.keep(
        texts.mapInPandas(partial(_index, wanted=wanted), "block long, term string, ids array<long>, places array<int>, counts array<int>"), "index"
    )

    lengths = index.filter("term is null")
    size = lengths.agg(
        F.coalesce(F.sum(F.size("places")), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)), F.lit(1)).alias("length"),
    ).first()
    held = index.filter("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * size["n"] + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * size["n"]).cast("int") for share in OWNER_SHARES[:-1])
    n_bundles = -(-asked.select("item").distinct().count() // BUNDLE_ITEMS) or 1
    demand = scratch.keep(
        asked.join(held, "term").select("item", "term", weight.alias("weight"), owner.alias("owner"), F.pmod("item", F.lit(n_bundles)).alias("bundle")),
        "demand",
    )
    postings = (
        index.filter("term is not null")
        .join(demand.groupBy("bundle", "term", "weight", "owner").agg(F.collect_list("item").alias("asking")), "term")
        .select("bundle", "block", "owner", "weight", "asking", "places", "counts")
    )

    # For each item, in ascending order, the weight of the terms that later owners hold.
    later = [F.coalesce(F.sum(F.when(F.col("owner") > stage, F.col("weight"))), F.lit(0)) for stage in range(len(OWNER_SHARES))]
    bundled = (
        demand.groupBy("bundle", "item")
        .agg(F.array(*later).alias("left"))
        .groupBy("bundle")
        .agg(F.sort_array(F.collect_list(F.struct("item", "left"))).alias("own"))
        .select("bundle", F.col("own.item").alias("items"), F.flatten("own.left").alias("left"))
    )
    def visit(stage: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        return lambda bundle, owned: _visit_owner(bundle, owned, stage, top)

    norm = F.expr(f"transform(counts, n -> 50 + (50L * n * {size['n']}L) div {size['length']}L)")
    bundles = (
        postings.select("bundle", "block").distinct()
        .join(lengths.select("block", "ids", norm.alias("norms")), "block")
        .join(bundled, "bundle")
        .select(
            "bundle", "block", "ids", "norms", "items", "left",
            F.expr("cast(array() as array<int>)").alias("slots"),
            F.expr("cast(array() as array<int>)").alias("places"),
            F.expr("cast(array() as array<long>)").alias("scores"),
        )
    )
    state = scratch.keep(bundles, "bundles")
    for stage in range(len(OWNER_SHARES)):
        owned = postings.filter(F.col("owner") == stage).drop("owner")
        state = state.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInPandas(visit(stage), state.schema)

    best = state.select("ids", "items", F.explode(F.arrays_zip("slots", "places", "scores")).alias("hit")).select(
        F.expr("items[hit.slots]").alias("item"), F.expr("ids[hit.places]").alias("doc_id"), F.col("hit.scores").alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id").distinct(), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
    )
