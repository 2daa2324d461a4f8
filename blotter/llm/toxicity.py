"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digits written for
letters. Lexicon entries are word beginnings and whole words that mark toxic
texts; exception phrases that hold an entry are matched too and weigh nothing,
since the longest match wins. The weight found is normalised by text length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import with_results
from blotter.sources.packaging import ship_package
from blotter.sources.storage import Scratch

# Letters of other scripts, digits and signs that are written for Latin letters.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһкмтвнαεορτυικν0134578@$",
    "aeopcyxijsdhkmtbhaeoptuikvoieastbas",
)
GAPS = re.compile(r"[\W_]+")
# Harmless phrases around words that insult elsewhere.
EXCEPTION_PHRASES = ["trash can", "trash bin", "clown fish", "pond scum", "sore loser", "trash collection"]
SHORTEST, LONGEST = 4, 8
# Labelled texts that a model is fitted on at most.
SAMPLE_TEXTS = 40_000
# Chance that any of the lexicon's entries is there by accident.
ERROR = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    slope: float
    offset: float


def fold(text: str | None) -> str:
    """Words of a text after folding, each between single spaces."""
    plain = unicodedata.normalize("NFKC", text or "").lower().translate(LOOKALIKES)
    return " " + GAPS.sub(" ", plain).strip() + " "


def entries(folded: str) -> set[str]:
    """Candidate lexicon entries of a text: whole words and word beginnings."""
    found = set()
    for word in set(folded.split()):
        if len(word) >= SHORTEST:
            found.add(f" {word[:40]} ")
            found.update(f" {word[:n]}" for n in range(SHORTEST, min(LONGEST, len(word)) + 1))
    return found


def automaton(weights: dict[str, float]):
    machine = ahocorasick.Automaton()
    for entry, weight in weights.items():
        machine.add_word(entry, (len(entry), weight))
    machine.make_automaton()
    return machine


def found_weight(machine, folded: str) -> float:
    """Sum of the weights of the longest entry at each place; exceptions weigh 0."""
    best: dict[int, tuple[int, float]] = {}
    for end, (length, weight) in machine.iter(folded):
        start = end - length + 1
        if length > best.get(start, (0, 0.0))[0]:
            best[start] = (length, weight)
    total, covered = 0.0, -1
    for start in sorted(best):
        length, weight = best[start]
        if start >= covered:
            total += weight
            if weight == 0:
                covered = start + length - 1
    return total


def feature(machine, text: str | None) -> float:
    """Weight found, normalised by the logarithm of the text's length in words."""
    folded = fold(text)
    return found_weight(machine, folded) / np.log2(8 + folded.count(" ")) if len(machine) else 0.0


def words_under(folded: str, beginnings: frozenset[str]) -> set[str]:
    """Whole words of a text that start with one of the beginnings."""
    words = {f" {word[:40]} " for word in folded.split()}
    return {w for w in words if any(w[: n + 1] in beginnings for n in range(SHORTEST, LONGEST + 1))}


def _count_entries(batches: Iterator[pd.DataFrame], find: Callable[[str], set[str]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, rows in batch.groupby("toxic"):
            counts: Counter = Counter()
            for text in rows["text"]:
                counts.update(find(fold(text)))
            if counts:
                yield pd.DataFrame({"entry": list(counts), "toxic": int(toxic), "n": list(counts.values())})


def entry_odds(rows: DataFrame, find: Callable[[str], set[str]], bad: int, good: int) -> DataFrame:
    """entry, toxic and other texts with it, and log-odds of toxic against other texts, for what ``find`` finds."""
    counts = rows.mapInPandas(partial(_count_entries, find=find), "entry string, toxic int, n long")
    table = counts.groupBy("entry").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    return table.select("entry", "bad", "good", odds.alias("w"))


def surprise(bad: int, good: int) -> Column:
    """How little chance explains an entry's share of toxic texts: minus the logarithm of a bound on its probability."""
    n, usual = F.col("bad") + F.col("good"), bad / (bad + good)
    share = F.col("bad") / n
    rest = F.when(F.col("good") > 0, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    return F.when(share > usual, n * (share * F.log(share / usual) + rest)).otherwise(0.0)


def labelled_texts(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """(text, toxic) of at most ``texts`` labelled documents, chosen by a hash of their ids.

    Only the chosen ids are sent to the tasks that hold the documents.
    """
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def without_nested(strong: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Weights of the entries to keep of (toxic texts, weight) by entry.

    A beginning gives way to the beginnings one letter longer when these are in
    as many toxic texts; otherwise it stands for every entry under it.
    """
    longer: Counter = Counter()
    for entry, (bad, _) in strong.items():
        if entry[-1] != " ":
            longer[entry[:-1]] += bad
    weights: dict[str, float] = {}
    for entry in sorted(strong, key=lambda e: (len(e), e)):
        bad, weight = strong[entry]
        covered = any(entry[:n] in weights for n in range(SHORTEST + 1, len(entry)))
        if not covered and (entry[-1] == " " or longer[entry] < bad):
            weights[entry] = weight
    return weights


def _features(batches: Iterator[pd.DataFrame], weights: dict[str, float]) -> Iterator[pd.DataFrame]:
    machine = automaton(weights)
    for batch in batches:
        yield pd.DataFrame({"x": [round(feature(machine, t), 1) for t in batch["text"]], "toxic": batch["toxic"]})


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic curve over counted points."""
    w = np.zeros(2)
    a = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (n * (p - y)) + 0.01 * w
        hessian = (a * (n * p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(w[0]), float(w[1])


def train_toxicity(labelled: DataFrame, min_log_odds: float = 2.5) -> ToxicityModel:
    """Learn the lexicon from every row (text, toxic 0/1) of a bounded sample; null labels are ignored.

    An entry is far commoner in toxic texts than elsewhere, and so often that
    chance doesn't explain it, given how many entries were tried. Of nested word
    beginnings the longest that cover the same toxic texts stay. Words under an
    entry that are no commoner in toxic texts than elsewhere become exceptions.
    """
    ship_package(labelled.sparkSession)
    scratch = Scratch(labelled.sparkSession, "toxicity")
    rows = scratch.keep(labelled.select("text", "toxic").filter("toxic is not null"), "texts")
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return ToxicityModel({}, 1.0, -5.0 if not bad else 5.0)
    tried = scratch.keep(entry_odds(rows, entries, bad, good), "entries")
    needed = float(np.log(max(1, tried.count()) / ERROR))
    strong = tried.filter((F.col("w") >= min_log_odds) & (surprise(bad, good) >= needed)).collect()
    weights = without_nested({r["entry"]: (r["bad"], r["w"]) for r in strong})
    beginnings = frozenset(e for e in weights if e[-1] != " ")
    harmless = entry_odds(rows, partial(words_under, beginnings=beginnings), bad, good).filter(F.col("w") <= 0).collect()
    weights |= {r["entry"]: 0.0 for r in harmless}
    weights |= {f" {phrase} ": 0.0 for phrase in EXCEPTION_PHRASES}
    points = rows.mapInPandas(partial(_features, weights=weights), "x double, toxic int").groupBy("x", "toxic").count().toPandas()
    scratch.drop("texts", "entries")
    slope, offset = fit_logistic(points["x"].to_numpy(float), points["toxic"].to_numpy(float), points["count"].to_numpy(float))
    return ToxicityModel(weights, slope, offset)


def _score(batches: Iterator[pd.Series], model: ToxicityModel) -> Iterator[pd.DataFrame]:
    machine = automaton(model.weights)
    for batch in batches:
        x = np.array([feature(machine, t) for t in batch], float)
        score = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
        yield pd.DataFrame({"score": score})


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every row of ``docs``; null and empty texts score as texts without matches."""
    return with_results(docs, ["doc_id"], "text", partial(_score, model=model), "score double")
