"""Language of a text: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over every labelled text. The weights are
trained with follow-the-regularised-leader and elastic-net penalties on a
bounded sample per language, then a temperature is fitted on held-out rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import with_results, without_ids
from blotter.llm.hashing import mix

FEATURES = 1 << 16
# Texts per language that the weights are fitted on.
SAMPLE_PER_LANGUAGE = 800
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-grams of a text's letters and word edges, with their counts."""
    folded = " " + NOT_LETTERS.sub(" ", text.lower()).strip() + " "
    totals = np.zeros(FEATURES, np.int64)
    for start in range(0, len(folded), PIECE):
        points = np.frombuffer(folded[start : start + PIECE + 2].encode("utf-32-le"), np.uint32).astype(np.uint64)
        grams = np.zeros(len(points), np.uint64)
        for n in range(1, 4):
            grams = grams[: len(points) - n + 1] * np.uint64(0x110000) + points[n - 1 :]
            own = grams[:PIECE]
            totals += np.bincount((mix(own + np.uint64(n)) % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
    index = np.flatnonzero(totals)
    return index, totals[index]


def tfidf(index: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[index]
    return values / max(np.sqrt((values**2).sum()), 1e-12)


def fit_ftrl(rows: list, labels: np.ndarray, classes: int, passes: int = 4, alpha=0.5, beta=1.0, l1=0.02, l2=0.01) -> np.ndarray:
    """FTRL-proximal weights (features x classes); ``l1`` keeps them sparse."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            index, x = rows[i]
            w = weights(index)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            step = (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / alpha
            z[index] += g - step * w
            n[index] += g * g
    return weights(slice(None)).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on held-out scores."""
    if not len(labels):
        return 1.0

    def loss(t):
        s = scores / t
        top = s.max(axis=1)
        return float((np.log(np.exp(s - top[:, None]).sum(axis=1)) + top - s[np.arange(len(labels)), labels]).mean())

    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            totals[ngram_counts(text)[0]] += 1
            texts += 1
    index = np.flatnonzero(totals)
    yield pd.DataFrame({"feature": np.append(index, -1), "n": np.append(totals[index], texts)})


def _sample_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counted = [ngram_counts(t) for t in batch["text"]]
        yield pd.DataFrame({"lang": batch["lang"], "index": [i for i, _ in counted], "counts": [c for _, c in counted]})


def train_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on rows (text, lang); rows with a null in either or without a letter are ignored.

    Returns None when nothing is left to learn from.
    """
    usable = labelled.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.mapInPandas(_frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = counts.loc[counts["feature"] < 0, "n"].sum()
    if not total:
        return None
    df = np.zeros(FEATURES)
    seen = counts[counts["feature"] >= 0]
    df[seen["feature"]] = seen["n"]
    idf = (np.log((1 + total) / (1 + df)) + 1).astype(np.float32)

    # Copies count once, so that no group of them fills a language's sample.
    hashed = usable.select("lang", F.xxhash64("text").alias("h")).distinct()
    first = Window.partitionBy("lang").orderBy("h")
    chosen = hashed.withColumn("r", F.row_number().over(first)).filter(F.col("r") <= sample_per_language).select("lang", "h")
    picked = (
        usable.withColumn("h", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "h"], "left_semi").dropDuplicates(["lang", "h"])
    )
    sample = picked.select("text", "lang").mapInPandas(_sample_features, "lang string, index array<int>, counts array<int>").collect()
    sample.sort(key=lambda r: (r["lang"], len(r["index"]), list(r["index"][:50]), list(r["counts"][:50])))
    languages = sorted({r["lang"] for r in sample})
    rows = []
    for r in sample:
        index = np.array(r["index"])
        rows.append((index, tfidf(index, np.array(r["counts"]), idf)))
    labels = np.array([languages.index(r["lang"]) for r in sample])
    held = np.arange(len(rows)) % 5 == 4
    fitted = [rows[i] for i in np.flatnonzero(~held)]
    weights = fit_ftrl(fitted, labels[~held], len(languages))
    scores = np.array([x @ weights[index] for index, x in (rows[i] for i in np.flatnonzero(held))])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[held]))


def _predict(batches: Iterator[pd.Series], model: LanguageModel | None) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch:
            if model is None or text is None or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0))
                continue
            index, counts = ngram_counts(text)
            p = softmax(tfidf(index, counts, model.idf) @ model.weights[index] / model.temperature)
            rows.append((model.languages[int(p.argmax())], float(p.max())))
        yield pd.DataFrame(rows, columns=["lang_pred", "score"])


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score (calibrated probability) for every row of ``docs``.

    Null texts, texts without a letter, and every text when there is no model
    are ``und`` with score 0.
    """
    return with_results(docs, ["doc_id"], "text", partial(_predict, model=model), "lang_pred string, score double")


def known_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` without the texts whose language cannot be told (null or no letter); no model rejects nothing."""
    if model is None:
        return docs
    return without_ids(docs, predict_language(docs, model).filter(F.col("lang_pred") == UNKNOWN))
