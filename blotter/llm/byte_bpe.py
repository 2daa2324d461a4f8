"""Byte-level BPE encoding and decoding from a file of ranked tokens.

The distinct words of a run of texts are encoded together: in each round every
word merges its lowest-ranked pair of neighbouring pieces, until no pair has a
rank. Texts then look up their words. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from blotter.llm.columns import with_results

# The published split pattern of these vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words of more bytes are merged one by one: together, each round costs the length of the word.
LONG_WORD = 64
# Above every rank: the pair cannot merge.
NEVER = np.int64(1) << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the lowest-ranked pair merges first, the leftmost on ties.

    Pairs wait in a heap, so a word of any length takes n log n steps.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    ends = list(range(1, n + 1))  # end of the piece that starts here; 0 once it is merged into another
    before = list(range(-1, n - 1))
    waiting: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = ends[start]
        if middle < n and (rank := ranks.get(word[start : ends[middle]])) is not None:
            heappush(waiting, (rank, start, ends[middle]))

    for start in range(n - 1):
        offer(start)
    while waiting:
        _, start, end = heappop(waiting)
        middle = ends[start]
        if not middle or middle >= n or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < n:
            before[end] = start
            offer(start)
        if before[start] >= 0:
            offer(before[start])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return ids


class Merges:
    """The ranks as arrays: the id of each byte, and the rank of each pair of ids that can merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks.get(bytes([b]), 0) for b in range(256)], np.int64)
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = np.array([h for h in halves if None not in h] or [(0, 0, NEVER)], np.int64)
        keys = (pairs[:, 0] << 32) + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], pairs[order, 2]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.ranks[found], NEVER)


def encode_words(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each word has. No word is empty."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(sizes) - sizes
    ids = merges.bytes[np.frombuffer(b"".join(words), np.uint8)]
    result = np.full(len(ids), -1, np.int64)  # an id stands where its first byte was
    place = np.arange(len(ids))
    pair = np.full(len(ids), NEVER)  # rank of an id with the next one of its word
    pair[:-1] = merges.rank(ids[:-1], ids[1:])
    pair[first + sizes - 1] = NEVER
    start = first
    while len(ids):
        lowest = np.minimum.reduceat((pair << 32) + np.arange(len(ids)), start)
        merging = lowest >> 32 < NEVER
        size = np.diff(start, append=len(ids))
        going = np.repeat(merging, size)
        result[place[~going]] = ids[~going]
        left = lowest[merging] & 0xFFFFFFFF  # one merge in each word that goes on
        ids[left] = pair[left]
        going[left + 1] = False
        left = np.cumsum(going)[left] - 1
        ids, place, pair = ids[going], place[going], pair[going]
        size = size[merging] - 1
        start = np.cumsum(size) - size
        pair[left] = NEVER
        for at in (left[left < start + size - 1], left[left > start] - 1):
            pair[at] = merges.rank(ids[at], ids[at + 1])
    kept = result >= 0
    return result[kept], np.add.reduceat(kept, first, dtype=np.int64)


def encode(texts: pd.Series, ranks: dict[bytes, int], merges: Merges) -> list[np.ndarray]:
    """Ids of each whole text; null and empty texts have none."""
    split = [SPLIT.findall(t) if t else [] for t in texts]
    ends = np.cumsum([len(words) for words in split])
    if not ends[-1]:
        return [np.empty(0, np.int32)] * len(split)
    word, distinct = pd.factorize(np.array(list(chain.from_iterable(split)), object))
    coded = [w.encode() for w in distinct]
    alone = np.array([len(w) > LONG_WORD or w in ranks for w in coded])
    ids, sizes = [], np.zeros(len(coded), np.int64)
    if not alone.all():
        made, sizes[~alone] = encode_words([w for w, a in zip(coded, alone) if not a], merges)
        ids.append(made)
    singly = [encode_word(coded[i], ranks) for i in np.flatnonzero(alone)]
    sizes[alone] = [len(s) for s in singly]
    ids = np.concatenate([*ids, np.fromiter(chain.from_iterable(singly), np.int64)]).astype(np.int32)
    order = np.argsort(alone, kind="stable")  # as ``ids`` holds the words
    start = np.empty(len(coded), np.int64)
    start[order] = np.cumsum(sizes[order]) - sizes[order]
    size = sizes[word]
    through = np.cumsum(size)
    every = ids[np.repeat(start[word] - through + size, size) + np.arange(through[-1])]
    stops = np.append(0, through)[ends]
    return np.split(every, stops[:-1])


def decode(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def _round_trip(batches: Iterator[pd.Series], ranks: dict[bytes, int], merges: Merges) -> Iterator[pd.DataFrame]:
    tokens = {rank: token for token, rank in ranks.items()}
    for texts in batches:
        ids = encode(texts, ranks, merges)
        yield pd.DataFrame({"ids": ids, "decoded": [decode(i.tolist(), tokens) for i in ids]})


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, ids and the bytes decoded from them, in one Python worker per task to save memory.

    Null and empty texts have no ids and decode to no bytes.
    """
    return with_results(docs, ["doc_id"], "text", partial(_round_trip, ranks=ranks, merges=Merges(ranks)), "ids array<int>, decoded binary")
