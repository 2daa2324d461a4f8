"""Groups of near-equal embeddings: sign hashing by random hyperplanes, checked by exact cosines.

Each of several tables cuts the space by its own random hyperplanes; vectors on
the same side of all of them share a bucket. The number of hyperplanes follows
the number of vectors, so buckets stay small, and the number of tables follows
from it, so a pair exactly at the limit is found with the chance ``recall``
and a closer one more surely.

No step lists the pairs of a group of copies. Equal vectors become one node
first. Small buckets are compared many at a time; a crowded one is cut into
parts, and each pair of parts is a task's work of its own. A task returns, for
each node, only how many vectors it met and the smallest node it hangs
together with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.near_duplicates import connected_components
from blotter.sources.packaging import ship_package
from blotter.sources.storage import Scratch

# Vectors compared together at most; a larger bucket is cut into parts of this size.
PART = 1000
# Buckets up to this size are compared many at a time.
FEW = 32
SEED = 20


def plan_tables(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """(hyperplanes of a table, tables) for so many vectors."""
    bits = min(60, max(8, math.ceil(math.log2(max(2, vectors)))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def _sign(batches: Iterator[pd.DataFrame], bits: int, tables: int) -> Iterator[pd.DataFrame]:
    """Adds to each vector its side of every table's hyperplanes, as one long per table."""
    planes: dict[int, np.ndarray] = {}
    weights = 1 << np.arange(bits, dtype=np.int64)
    for batch in batches:
        codes = [np.empty(0, np.int64)] * len(batch)
        sizes = batch["embedding"].map(len).to_numpy()
        for size in np.unique(sizes):
            if size not in planes:
                planes[size] = np.random.default_rng([SEED, size]).standard_normal((size, tables * bits))
            rows = np.flatnonzero(sizes == size)
            sides = np.stack(batch["embedding"].iloc[rows].to_numpy()).astype(float) @ planes[size] > 0
            for row, own in zip(rows, sides.reshape(len(rows), tables, bits) @ weights):
                codes[row] = own
        yield batch.assign(codes=codes)


def _lowest_reachable(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``nodes`` positions, the smallest position reachable by the links a - b."""
    low = np.arange(nodes)
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            return low


def _unit_vectors(embeddings: pd.Series) -> np.ndarray:
    """Embeddings scaled to length one, in double precision; shorter ones are filled up with zeros."""
    sizes = embeddings.map(len).to_numpy()
    out = np.zeros((len(embeddings), sizes.max()))
    for size in np.unique(sizes):
        out[sizes == size, :size] = np.stack(embeddings[sizes == size].to_numpy())
    out /= np.abs(out).max(axis=1, keepdims=True)  # first, so that no square under- or overflows
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _compare(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the vectors of each bucket in ``cell``, summed up per node.

    A pair that shares buckets of several tables counts in the first of them
    only. In a cell of two parts of a crowded bucket, only pairs across count.
    """
    cell = cell.sort_values(["bucket", "node"], ignore_index=True)
    bucket, part, across = (cell[name].to_numpy() for name in ("bucket", "part", "across"))
    codes, table, vectors = np.stack(cell["codes"].to_numpy()), cell["table"].to_numpy(), _unit_vectors(cell["embedding"])
    _, starts, sizes = np.unique(bucket, return_index=True, return_counts=True)
    few = np.repeat(sizes <= FEW, sizes)
    pairs = [(np.empty(0, int), np.empty(0, int))]
    for step in range(1, min(FEW, len(cell))):  # all small buckets at once: each vector with the one ``step`` places on
        a = np.flatnonzero(few[step:] & (bucket[step:] == bucket[:-step]))
        a = a[~across[a] | (part[a] != part[a + step])]
        a = a[~((codes[a] == codes[a + step]) & (np.arange(codes.shape[1]) < table[a, None])).any(axis=1)]
        a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= cosine]
        pairs.append((a, a + step))
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):  # each larger one as a matrix
        own = slice(start, start + size)
        linked = np.triu(vectors[own] @ vectors[own].T >= cosine, 1)
        if across[start]:
            linked &= part[own, None] != part[None, own]
        for earlier in range(table[start]):
            linked &= codes[own, earlier, None] != codes[None, own, earlier]
        a, b = np.nonzero(linked)
        pairs.append((start + a, start + b))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    node, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
    links = np.zeros(len(cell), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    out = pd.DataFrame({"node": node, "links": links, "low": node[_lowest_reachable(len(cell), a, b)]})
    return out[out["links"] > 0]


def embedding_groups(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.99) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Rows link when their labels are equal and the cosine of their embeddings,
    in double precision, is at least ``cosine``. n_links counts the rows linked
    directly, component_id is the smallest vec_id reachable, and kept marks the
    row that it names. A null label, and an embedding that is null, empty or
    zero or has a null, infinite or undefined component, links with nothing;
    embeddings of different lengths never link. A repeated row is a vector of
    its own, linked with its copies. A null vec_id never names a group unless
    all its ids are null, and is never kept. Other columns are ignored.

    Distinct vectors are told apart by a 64-bit hash.
    """
    ship_package(vectors.sparkSession)
    scratch = Scratch(vectors.sparkSession, "embedding_duplicates")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        "vec_id", "embedding", F.when(usable, F.xxhash64("label", F.size("embedding"), "embedding")).alias("node"), "label"
    )
    space = F.xxhash64(F.first("label"), F.size(F.first("embedding")))
    nodes = scratch.keep(
        rows.filter("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"), space.alias("space")),
        "nodes",
    )
    largest, total = nodes.groupBy("space").count().agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    bits, tables = plan_tables(largest, cosine, recall)
    columns = f"node long, copies long, embedding {dict(nodes.dtypes)['embedding']}, space long, codes array<long>"
    signed = scratch.keep(nodes.mapInPandas(partial(_sign, bits=bits, tables=tables), columns), "signed")

    placed = signed.select("node", "space", F.posexplode("codes").alias("table", "code")).select(
        "node", "table", F.xxhash64("space", "table", "code").alias("bucket")
    )
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / PART)
    entries = (
        placed.join(shared, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("node", F.lit(SEED)), parts))
        # Every part meets itself and each other part once.
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("across", F.col("part") != F.col("other"))
        .withColumn("low_part", F.least("part", "other"))
        .withColumn("high_part", F.greatest("part", "other"))
    )
    # Small buckets share cells of about PART rows; each pair of parts of a crowded one has its own.
    cells = max(1, math.ceil(total * tables / PART))
    entries = entries.withColumn(
        "cell",
        F.when(F.col("size") > PART, F.xxhash64("bucket", "low_part", "high_part")).otherwise(F.pmod(F.xxhash64("bucket", F.lit(SEED)), F.lit(cells))),
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return _compare(cell, cosine)

    met = scratch.keep(
        entries.select("cell", "bucket", "table", "part", "across", "node")
        .join(signed.drop("space"), "node")
        .groupBy("cell")
        .applyInPandas(compare, "node long, links long, low long"),
        "met",
    )
    scratch.drop("signed")
    components = connected_components(met.filter("node != low").select(F.col("node").alias("a"), F.col("low").alias("b")), f"{scratch.folder}/components")
    linked = nodes.select("node", "copies").join(met.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(components, "node", "left")
    member = rows.select("vec_id", "node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = member.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = member.join(names, "component", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return named.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
