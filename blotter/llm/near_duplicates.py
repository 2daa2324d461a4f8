"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Candidates come from PartEnum signatures. Two sets in neighbouring size bands
that reach the similarity differ in at most ``k`` shingles. The shingle domain
is cut into more than ``k`` parts, so at least one part agrees: each set emits
one signature per part.

The join never lists all pairs of a group of copies. Equal sets become one node
first; each node is compared with one node that shares a signature and comes
first there; only nodes that are still in different components are then
compared with each other.

A shared signature is weak evidence where texts share a long passage. So each
set carries a sketch: the parity of its shingles in each of 512 buckets. Two
sketches differ in no more bits than the sets do in shingles, so pairs that
differ in too many bits are left out without losing a link. Large sets fill 512
buckets, so they carry a second sketch that grows with the set. Before whole sets
travel for the exact check, each pair is looked at again with such sketches.

Similar sets share many signatures, but are to be compared once. Each set also
carries its smallest signature of each of a few kinds. The first one that two
sets have in common is where they meet; their other shared signatures then
bring up no pair. Two sets without such a meeting place meet at all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.columns import pieces, with_results, without_ids
from blotter.llm.hashing import mix, space_words, window_hashes, word_hashes
from blotter.operators.joins import small
from blotter.sources.packaging import ship_package
from blotter.sources.storage import Scratch, materialize

# Nodes or signatures broadcast at most, two longs each (32 MB).
BROADCAST_NODES = 2_000_000
SKETCH_LONGS = 8
# Kinds of signatures whose smallest a set remembers.
MEETINGS = 8
# Ranges of signatures that are grouped one after another, so that only one range is shuffled at a time.
RANGES = 8
RANGE_COLUMNS = [f"signatures_{i}" for i in range(RANGES)]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, no words none."""
    hashes = word_hashes(space_words(text))
    return np.unique(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def set_node(shingles: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    with np.errstate(over="ignore"):
        total = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))
    return int(total.view(np.int64)[0])


def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(band, largest size) of the band that holds ``size`` and of the next one."""
    band, high = 0, 1
    while high < size:
        band, high = band + 1, (high + 1) * 100 // percent
    return [(band, high), (band + 1, (high + 1) * 100 // percent)]


@cache
def parts_and_spares(high: int, percent: int) -> tuple[int, int]:
    """Parts for a band of sets up to ``high`` shingles, and how many of them are spare.

    There are as many spares as parts that a set of the band may well leave empty.
    """
    differing = 2 * high * (100 - percent) // (100 + percent)
    spare = 0
    for _ in range(3 if differing else 0):
        parts = differing + 1 + spare
        empty = parts * math.exp(-high * percent / 100 / parts)
        spare = math.ceil(empty + 4 * math.sqrt(empty))
    return differing + 1 + spare, spare


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of one set for its own size band and the next.

    An empty part's signature says nothing, so there are some spare parts: a set
    with no more empty parts than spares leaves their signatures out without
    losing a pair, any other set keeps them.
    """
    out = []
    spread = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    for band, high in size_bands(len(shingles), percent):
        parts, spare = parts_and_spares(high, percent)
        part = (shingles % np.uint64(parts)).astype(np.int64)
        counts = np.bincount(part, minlength=parts)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread[np.argsort(part, kind="stable")], dtype=np.uint64)])
        ends = np.cumsum(counts)
        place = np.arange(parts, dtype=np.uint64) + (np.uint64(band) << np.uint64(40))
        made = mix(mix(sums[ends] - sums[ends - counts]) + place)
        out.append(made[counts > 0] if (counts == 0).sum() <= spare else made)
    return np.unique(np.concatenate(out))


def in_ranges(own: np.ndarray) -> list[np.ndarray]:
    """Sorted signatures, cut into ``RANGES`` equal ranges of their values."""
    bounds = np.arange(1, RANGES, dtype=np.uint64) * np.uint64(2**64 // RANGES)
    return [part.view(np.int64) for part in np.split(own, np.searchsorted(own, bounds))]


def sketch(shingles: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """Whether the number of shingles in each bucket is odd, as bits of a few longs."""
    bits = 64 * longs
    odd = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch with one to two buckets for each shingle, a power of two."""
    return sketch(shingles, 1 << max(0, (len(shingles) - 1).bit_length() - 6))


def fine_difference(x: str, y: str) -> Column:
    """Bits in which two fine sketches differ; the longer is folded until both are of one length.

    A bucket of a sketch of half the length holds the shingles of two buckets that lie half a sketch apart.
    """
    halves = "slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2)"
    folded = "if(size({0}) > size({1}), zip_with(" + halves + ", (p, q) -> p ^ q), {0})"
    bits = f"zip_with({folded.format(x, y)}, {folded.format(y, x)}, (p, q) -> bit_count(p ^ q))"
    return F.expr(f"aggregate({bits}, 0, (total, n) -> total + n)")


def within_reach(difference: Column, total: Column, percent: int) -> Column:
    """Whether sets of ``total`` shingles together may be similar although their sketches differ in so many bits."""
    return (100 + percent) * difference <= (100 - percent) * total


def meeting_places(own: np.ndarray, node: int) -> np.ndarray:
    """The smallest signature of each kind; where there is none the set's own name, which no other set has."""
    places = np.full(MEETINGS, node, np.int64)
    kinds = own % np.uint64(MEETINGS)
    for kind in np.unique(kinds):
        places[int(kind)] = own[kinds == kind].min().view(np.int64)
    return places


def met_elsewhere(a: str, b: str) -> Column:
    """Whether ``a`` and ``b`` meet at another signature than that of ``a``'s row."""
    common = ", ".join(f"case when {a}.meetings[{i}] = {b}.meetings[{i}] then {a}.meetings[{i}] end" for i in range(MEETINGS))
    return F.expr(f"coalesce(coalesce({common}) != {a}.signature, false)")


def maybe_similar(a: str, b: str, percent: int) -> Column:
    """False only if the sizes or sketches of ``a`` and ``b`` rule the similarity out."""
    small_side, large_side = f"least({a}.n_shingles, {b}.n_shingles)", f"greatest({a}.n_shingles, {b}.n_shingles)"
    differing = " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(SKETCH_LONGS))
    return F.expr(
        f"100 * {small_side} >= {percent} * {large_side}"
        f" and {100 + percent} * ({differing}) <= {100 - percent} * ({a}.n_shingles + {b}.n_shingles)"
    )


def _sign(batches: Iterator[pd.Series], width: int, percent: int) -> Iterator[pd.DataFrame]:
    """Size, node, sketches, meeting places and signatures of each text; of equal sets in a task only the first gets more than the first two."""
    seen: set[int | None] = {None}
    for batch in batches:
        rows = []
        for text in batch:
            shingles = shingle_set(text, width)
            node = set_node(shingles) if len(shingles) else None
            if node in seen:
                rows.append((len(shingles), node, *[None] * (3 + RANGES)))
                continue
            seen.add(node)
            own = signatures(shingles, percent)
            fine = fine_sketch(shingles) if len(shingles) > 64 * SKETCH_LONGS else None
            rows.append((len(shingles), node, sketch(shingles), fine, meeting_places(own, node), *in_ranges(own)))
        made = pd.DataFrame(rows, columns=["n_shingles", "node", "sketch", "fine", "meetings", *RANGE_COLUMNS], dtype=object)
        yield made.assign(n_shingles=made["n_shingles"].astype("int64"), node=pd.array(made["node"], dtype="Int64"))


def _sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for texts in pieces(batch["text"] for batch in batches):
        sets = [s for s in (shingle_set(t, width) for t in texts) if len(s)]
        nodes = np.array([set_node(s) for s in sets], np.int64)
        yield pd.DataFrame({"node": nodes, "fine": [fine_sketch(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})


def shared_signatures(signed: DataFrame, column: str) -> DataFrame:
    """(node, signature, leader) for the signatures in ``column`` that several nodes have; leader is the smallest of them."""
    group = Window.partitionBy("signature")
    keyed = signed.select("node", F.explode(column).alias("signature"))
    keyed = keyed.withColumns({"leader": F.min("node").over(group), "last": F.max("node").over(group)})
    return keyed.filter("leader != last").drop("last")


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b): the smallest node reachable.

    Each step takes the smallest label among a node's neighbours and then that
    label's own label, and is written out, so lineage stays short.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/both")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), f"{folder}/0")
    step = 0
    while True:
        step += 1
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        target = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        moved = materialize(
            lower.join(target, "via").select("node", "old", F.least("via", "beyond").alias("component")), f"{folder}/{step}"
        )
        labels = moved.select("node", "component")
        if moved.filter("old != component").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Texts link when their distinct word shingles have a Jaccard similarity of
    at least ``percent`` / 100; component_id is the smallest doc_id reachable.
    Null or wordless texts are linked with nothing and keep their own id.
    Repeated rows each return a row. A null doc_id never names a component
    unless the whole component has none. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    texts = docs.select("doc_id", "text")
    made = "n_shingles long, node long, sketch array<long>, fine array<long>, meetings array<long>, " + ", ".join(f"{c} array<long>" for c in RANGE_COLUMNS)
    signed = scratch.keep(with_results(texts, ["doc_id"], "text", partial(_sign, width=width, percent=percent), made), "signed")
    shared = scratch.keep_parts((shared_signatures(signed, column) for column in RANGE_COLUMNS), "shared")
    signed = scratch.keep(signed.drop(*RANGE_COLUMNS), "sets")
    scratch.drop("signed")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = scratch.keep(pairs, f"{name}_pairs")
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        # One or a few texts of each wanted set, found by id, so that Python sees no others.
        holders = signed.filter("sketch is not null").join(small(wanted, BROADCAST_NODES), "node", "left_semi")
        holders = small(holders.select(F.col("doc_id").alias("holder")).distinct(), BROADCAST_NODES)
        chosen = texts.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
        sets = scratch.keep(
            chosen.mapInPandas(partial(_sets, width=width), "node long, fine array<long>, shingles array<long>")
            .join(small(wanted, BROADCAST_NODES), "node", "left_semi")
            .groupBy("node")
            .agg(F.first("fine").alias("fine"), F.first("shingles").alias("shingles")),
            f"{name}_sets",
        )
        sketched = pairs.join(sets.select(F.col("node").alias("a"), F.col("fine").alias("x"), F.size("shingles").alias("m")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("fine").alias("y"), F.size("shingles").alias("n")), "b"
        )
        close = within_reach(fine_difference("x", "y"), F.col("m") + F.col("n"), percent)
        # Sets of very different sizes, which only a low similarity allows, have no comparable sketches.
        likely = scratch.keep(sketched.filter(F.coalesce(close, F.lit(True))).select("a", "b"), f"{name}_likely")
        both = likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"
        )
        common = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("n"), (F.size("x") + F.size("y")).alias("total"))
        links = scratch.keep(common.filter(f"100 * n >= {percent} * (total - n)").select("a", "b"), f"{name}_links")
        scratch.drop(f"{name}_pairs", f"{name}_likely", f"{name}_sets")
        return links

    in_question = shared.select("node").distinct()
    nodes = scratch.keep(
        signed.filter("sketch is not null")
        .join(small(in_question, BROADCAST_NODES), "node", "left_semi")
        .groupBy("node")
        .agg(F.first("n_shingles").alias("n_shingles"), *[F.first(c).alias(c) for c in ["sketch", "fine", "meetings"]]),
        "nodes",
    )
    stars = shared.filter("node != leader").select("leader", "node").distinct()
    first = (
        stars.join(nodes.alias("b"), "node")
        .join(nodes.withColumnRenamed("node", "leader").alias("a"), "leader")
        .filter(maybe_similar("a", "b", percent))
        .groupBy(F.col("node").alias("b"))
        .agg(F.min("leader").alias("a"))
    )
    links = verified(first.select("a", "b"), "star")
    components = connected_components(links, f"{scratch.folder}/first")

    placed = shared.join(components, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    apart = scratch.keep(placed.join(mixed.select("signature"), "signature", "left_semi").distinct().join(nodes, "node"), "apart")
    scratch.drop("shared", "nodes")
    rest = (
        apart.alias("l")
        .join(
            apart.alias("r"),
            F.expr("l.signature = r.signature and l.node < r.node and l.component != r.component") & maybe_similar("l", "r", percent)
            & ~met_elsewhere("l", "r")
            & F.coalesce(within_reach(fine_difference("l.fine", "r.fine"), F.col("l.n_shingles") + F.col("r.n_shingles"), percent), F.lit(True)),
        )
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
        .distinct()
    )
    more = verified(rest, "rest")
    if not more.isEmpty():
        components = connected_components(links.union(more), f"{scratch.folder}/second")

    member = signed.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    member = member.withColumn("component", F.coalesce("component", "node"))
    names = member.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Repeated rows of one document count once; documents without words or id stay.
    """
    groups = near_duplicate_groups(docs, width, percent).select("doc_id", "component_id")
    groups = Scratch(docs.sparkSession, "one_per_group").keep(groups, "groups")
    firsts = without_ids(docs, groups.filter("component_id != doc_id"))
    repeated = groups.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    # Only rows of ids that occur more than once are compared with each other.
    again = firsts.join(small(repeated, BROADCAST_NODES), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without_ids(firsts, repeated).unionByName(again.select(*docs.columns))
