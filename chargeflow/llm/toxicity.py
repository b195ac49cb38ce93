"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic when at least one of its sentences is. With sentence probabilities
p, the document's is the noisy-or 1 - (1 - leak) * prod(1 - p). Only the document's label
is known in training, so the gradient decides which sentences carry it. A sentence is
described by its words and their beginnings, which lets inflected forms share a weight.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value

ship_by_value(__name__)

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
PREFIXES = (4, 5, 6)
THRESHOLD = 0.3
# Most labelled documents of each class that are gathered to fit the model.
SAMPLE_PER_CLASS = 4000
SCORED = "score double, sentences array<struct<start int, length int, score double>>"


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)]


class WordWeights(dict):
    """Weight of each word seen so far; forgets them when there are too many."""

    def __init__(self, weights: dict[str, float], room: int = 500_000):
        super().__init__()
        self.weights, self.room = weights, room

    def __missing__(self, word: str) -> float:
        if len(self) >= self.room:
            self.clear()
        weight = self[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return weight


def telling_features(words: list[set[str]], toxic: np.ndarray, least: int = 3, chi2: float = 20.0) -> list[str]:
    """Features that toxic documents have clearly more often than the others."""
    counts = Counter(), Counter()
    for own, label in zip(words, toxic):
        counts[int(label)].update({f for word in own for f in features(word)})
    n1, n0 = max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    found = []
    for feature, a in counts[1].items():
        b = counts[0][feature]
        share = (a + b) / (n1 + n0)
        spread = share * (1 - share) * (1 / n1 + 1 / n0)
        if a >= least and a / n1 > b / n0 and (spread == 0 or (a / n1 - b / n0) ** 2 / spread >= chi2):
            found.append(feature)
    return sorted(found)


def fit(texts: list[str], toxic: np.ndarray, importance: np.ndarray, steps: int = 400) -> dict:
    """Sentence weights, sentence bias and document leak that make the labels likeliest."""
    vocabulary = telling_features([set(WORD.findall(t.lower())) for t in texts], toxic)
    index = {f: i for i, f in enumerate(vocabulary)}
    bag, sentence, owner = [], [], []
    for d, text in enumerate(texts):
        for part in SENTENCE.findall(text):
            known = {index[f] for w in WORD.findall(part.lower()) for f in features(w) if f in index}
            if known:
                bag.extend(known)
                sentence.extend([len(owner)] * len(known))
                owner.append(d)
    bag, sentence, owner = (np.array(x, dtype=np.int64) for x in (bag, sentence, owner))
    theta = np.concatenate([np.full(len(vocabulary), 1.0), [-2.0, -3.0]])  # weights, bias, leak
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    scale = importance / importance.sum()
    for step in range(1, steps + 1):
        w, bias, leak = theta[:-2], theta[-2], theta[-1]
        z = np.bincount(sentence, w[bag], len(owner)) + bias
        clean = np.bincount(owner, np.logaddexp(0, z), len(texts)) + np.logaddexp(0, leak)  # -log P(clean)
        # d likelihood / d clean: -1 where the label is 0, P(clean) / P(toxic) where it is 1
        pull = scale * np.where(toxic == 1, 1 / np.expm1(np.clip(clean, 1e-9, 500)), -1.0)
        by_sentence = pull[owner] / (1 + np.exp(-z))
        slope = np.concatenate([np.bincount(bag, by_sentence[sentence], len(w)) - 1e-4 * w,
                                [by_sentence.sum(), pull.sum() / (1 + np.exp(-leak))]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return {"weights": dict(zip(vocabulary, theta[:-2].tolist())), "bias": float(theta[-2]), "leak": float(theta[-1])}


def score_text(text: str, known: WordWeights, bias: float, leak: float) -> tuple[float, list]:
    """The document's probability and its sentences that are likelier toxic than not."""
    clean, offending = float(np.logaddexp(0, leak)), []
    if any(known[w] for w in set(WORD.findall(text.lower()))):
        for part in SENTENCE.finditer(text):
            weights = [x for w in set(WORD.findall(part[0].lower())) if (x := known[w])]
            if weights:
                z = min(sum(weights) + bias, 500.0)
                clean += float(np.logaddexp(0, z))
                if z >= 0:
                    offending.append((part.start(), len(part[0]), float(1 / (1 + np.exp(-z)))))
    return float(-np.expm1(-clean)), offending


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> dict:
    """Fit on at most `per_class` labelled documents of each class.

    The sample is the rows of `labels` (doc_id, toxic) with the smallest hashes of
    doc_id; each class is weighted back to its full count. Null labels and documents
    without a label are left out. Without any label every text scores the same.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)").dropDuplicates(["doc_id"])
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(parts[0].unionAll(parts[1])), "doc_id").orderBy("doc_id", "text").select("text", "toxic").toPandas()
    toxic = rows["toxic"].to_numpy(dtype=np.int64)
    if not len(rows):
        return {"weights": {}, "bias": -2.0, "leak": -3.0}
    taken = np.bincount(toxic, minlength=2)
    importance = np.array([totals.get(c, 0) / max(taken[c], 1) for c in (0, 1)])[toxic]
    return fit(rows["text"].tolist(), toxic, importance)


def toxicity(text: Column, model: dict) -> Column:
    """Struct of `score` (0 to 1) and the offending `sentences` of a text; null counts as empty.

    `start` and `length` of a sentence are code points.
    """
    @F.pandas_udf(SCORED)
    def scored(texts: pd.Series) -> pd.DataFrame:
        known = WordWeights(model["weights"])
        return pd.DataFrame([score_text(t or "", known, model["bias"], model["leak"]) for t in texts],
                            columns=["score", "sentences"])

    return scored(text)


def is_held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never used for training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train_on_folder(spark: SparkSession, folder: str) -> dict:
    """The model fitted to the stored documents and the labels that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return train(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the number of sentences that give offence."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = documents.select("doc_id", toxicity(F.col("text"), train_on_folder(spark, folder)).alias("found"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("found.sentences").alias("n_offending"),
    )
