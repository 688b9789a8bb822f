"""Scores documents for toxicity and locates the sentences that cause it.

Only whole documents are labelled. Each sentence therefore gets a hidden chance p of being toxic,
and the document's chance is their noisy-or: 1 - (1 - leak) * product(1 - p). Fitting this to the
documents' labels teaches the sentence scores which words are to blame. The leak stands for
toxicity without any telling word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.samples import labelled_sample, remainder

DOCUMENTS_PER_LABEL = 3000
MAX_CHARS = 50_000
# Features seen in fewer labelled documents than this are ignored.
MIN_DOCUMENTS = 4
MAX_FEATURES = 5000
# Words without telling features that a task remembers.
PLAIN_WORDS = 1 << 19

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Weight of each telling feature, the sentences' bias, and the leak."""

    weights: dict[str, float]
    bias: float
    leak: float


def word_features(word: str) -> tuple[str, ...]:
    """A word and its stems, marked by a dash; one stem covers many inflected forms."""
    return (word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n))


def _telling(texts: list[str], labels: np.ndarray) -> list[str]:
    """The features whose documents' labels differ most from the others'.

    Only features of toxic documents are ever held.
    """
    toxic, clean = Counter(), Counter()
    for wanted in (1, 0):
        for text, label in zip(texts, labels):
            if label == wanted:
                features = {f for w in set(_WORD.findall(text.lower())) for f in word_features(w)}
                if label:
                    toxic.update(features)
                else:
                    clean.update(f for f in features if f in toxic)
    n, m = labels.sum() + 1, len(labels) - labels.sum() + 1
    strength = {f: np.log((k + 0.5) / n) - np.log((clean[f] + 0.5) / m) for f, k in toxic.items() if k + clean[f] >= MIN_DOCUMENTS}
    # Strong and frequent first.
    ranked = sorted((f for f, s in strength.items() if s > 1), key=lambda f: (-strength[f] * np.sqrt(toxic[f]), f))
    return ranked[:MAX_FEATURES]


def fit_toxicity_model(texts, labels) -> ToxicityModel:
    """Fits sentence weights to document labels by gradient descent on the noisy-or likelihood."""
    labels = np.asarray(labels, float)
    names = _telling(texts, labels.astype(int))
    index = {f: i for i, f in enumerate(names)}
    document, sentence, feature, n = [], [], [], 0
    for d, text in enumerate(texts):
        for words in _SENTENCE.findall(text.lower()):
            known = {index[f] for w in set(_WORD.findall(words)) for f in word_features(w) if f in index}
            if known:
                document.append(d)
                sentence += [n] * len(known)
                feature += known
                n += 1
    document, sentence, feature = (np.array(x, np.int64) for x in (document, sentence, feature))
    plain = np.ones(len(labels), bool)
    plain[document] = False
    leak = float(np.clip(labels[plain].mean() if plain.any() else 0.0, 1e-4, 0.4))
    weights, bias = np.full(len(names), 0.5), -2.0
    scale = np.full(len(names) + 1, 1e-8)
    for _ in range(200 if n else 0):
        z = bias + np.bincount(sentence, weights[feature], n)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = (1 - leak) * np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(labels)))
        blame = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        slope = p * blame[document]
        gradient = np.append(np.bincount(feature, slope[sentence], len(names)) - 0.1, slope.sum())
        scale += gradient**2
        step = 0.3 * gradient / np.sqrt(scale)
        weights = np.maximum(weights + step[:-1], 0)  # a word can only add to a suspicion
        bias += step[-1]
    return ToxicityModel({f: w for f, w in zip(names, weights.tolist()) if w > 0.1}, float(bias), leak)


def score_text(model: ToxicityModel, text: str | None, plain: set[str]) -> tuple[float, list[dict]]:
    """A text's score, and each likely toxic sentence with its place and score.

    ``plain`` remembers words without telling features from one text to the next.
    """
    lowered = (text or "").lower()
    known = {}
    for word in set(_WORD.findall(lowered)) - plain:
        telling = [f for f in word_features(word) if f in model.weights]
        if telling:
            known[word] = telling
        elif len(plain) < PLAIN_WORDS:
            plain.add(word)
    clean, found = 1 - model.leak, []
    if known and len(lowered) != len(text):  # a letter whose lower case is longer would shift the places
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for s in _SENTENCE.finditer(lowered) if known else ():
        features = {f for w in _WORD.findall(s[0]) if w in known for f in known[w]}
        if features:
            z = model.bias + sum(model.weights[f] for f in features)
            p = 1 / (1 + np.exp(-min(max(z, -30.0), 30.0)))
            clean *= 1 - p
            if p >= 0.5:
                found.append({"start": s.start(), "end": s.end(), "score": float(p)})
    return float(1 - clean), found


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Toxicity of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); a bounded sample of those where ``learn_from`` holds is
    learned from. Returns ``doc_id``, ``held_out`` (not ``learn_from``), ``score`` (0 to 1), ``predicted`` (1 from
    0.5) and ``sentences``: start, end and score of each sentence that is more likely toxic than
    not. A text without telling words gets the leak as its score; so does a missing one.
    """
    known = labels.where(learn_from).select("doc_id", F.col("toxic").alias("label"))
    sample = labelled_sample(docs, known, DOCUMENTS_PER_LABEL, MAX_CHARS)
    model = fit_toxicity_model(sample["text"].tolist(), sample["label"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted, plain = ToxicityModel(**shared.value), set()
        for batch in batches:
            scored = [score_text(fitted, t, plain) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "score": [s for s, _ in scored],
                    "predicted": [int(s >= 0.5) for s, _ in scored],
                    "sentences": [f for _, f in scored],
                }
            )

    return docs.select("doc_id", (~learn_from).alias("held_out"), "text").mapInPandas(
        score,
        "doc_id long, held_out boolean, score double, predicted int, sentences array<struct<start:int,end:int,score:double>>",
    )


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table; a fifth of the labels is never learned from."""
    tables = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(*tables, F.coalesce(remainder(5) != 0, F.lit(True)))
