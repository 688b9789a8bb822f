"""Tells the language of texts with error-correcting output codes.

Each language has a codeword. Each bit has a binary classifier over the text's byte n-grams, which
separates the languages with a 1 there from those with a 0. The predicted bits are compared with
all codewords: every bit costs a loss that grows with its margin on the wrong side, weighted by the
classifier's reliability, and the codeword of least loss wins. One wrong bit therefore rarely
changes the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.samples import labelled_sample, remainder
from tarmac.llm.text_hash import encoded

FEATURES = 1 << 12
DOCUMENTS_PER_LANGUAGE = 500
MAX_CHARS = 50_000
UNKNOWN = "und"
# A text is ambiguous if the second-best language is more than this likely.
AMBIGUOUS = 0.25

_LETTER = regex.compile(r"\p{L}")
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Codewords (languages by bits, +1 or -1), classifier weights, and each bit's reliability."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray


def ngram_features(texts) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams and 4-grams; a row per text."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, encoded(texts)):
        b = _LETTERS[np.frombuffer(b" " + text.lower() + b"  ", np.uint8)]
        three = b[:-3] * np.uint32(65_599) + b[1:-2] * np.uint32(2_654_435_761) + b[2:-1] * np.uint32(40_503)
        four = three * np.uint32(31) + b[3:] * np.uint32(97_003_423)
        inside = b[1:-2] != 32
        both = np.concatenate((three[inside], four[inside])) * np.uint32(0x9E3779B1) >> np.uint32(20)
        if len(both):
            row[:] = np.sqrt(np.bincount(both, minlength=FEATURES) / len(both))
    return out


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``n`` languages, far apart from each other.

    Few languages get every way to split them in two; many get the best of some random codes.
    """
    if n <= 6:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1)
    bits = int(np.ceil(10 * np.log2(n)))
    rng = np.random.default_rng(5)
    tries = [rng.choice([-1, 1], (n, bits)) for _ in range(200)]
    return max(tries, key=lambda c: bits - (c @ c.T - 2 * bits * np.eye(n)).max())


def fit_language_model(texts, languages) -> LanguageModel:
    """Fits all bits' logistic classifiers at once by gradient descent."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    x = ngram_features(texts)
    label = np.searchsorted(names, languages)
    target = codes[label].astype(np.float32)
    # Every language counts alike.
    each = (1 / np.bincount(label)[label][:, None] / len(names)).astype(np.float32)
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed_w, speed_b = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(80):
        pull = each * target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30)))
        speed_w = 0.9 * speed_w + (x.T @ pull - 1e-5 * weights)
        speed_b = 0.9 * speed_b + pull.sum(0)
        weights += 20 * speed_w
        bias += 2 * speed_b
    right = (each * (target * (x @ weights + bias) > 0)).sum(0)
    trust = np.log(np.clip(right, 0.51, 0.999) / (1 - np.clip(right, 0.51, 0.999)))
    return LanguageModel(names, codes, weights, bias, trust / trust.sum())


def predict_languages(model: LanguageModel, texts) -> pd.DataFrame:
    """``lang_pred``, ``score`` and ``ambiguous`` for each text."""
    margins = ngram_features(texts) @ model.weights + model.bias
    wrong = np.logaddexp(0, -margins[:, None, :] * model.codes[None, :, :])
    loss = (wrong * model.trust).sum(2) * model.codes.shape[1]
    chance = np.exp(loss.min(1, keepdims=True) - loss)
    chance /= chance.sum(1, keepdims=True)
    best = chance.argmax(1)
    score = chance[np.arange(len(chance)), best]
    second = np.sort(chance, 1)[:, -2] if chance.shape[1] > 1 else np.zeros(len(chance))
    known = np.array([isinstance(t, str) and _LETTER.search(t) is not None for t in texts], bool)
    return pd.DataFrame(
        {
            "lang_pred": np.where(known, np.array(model.languages, object)[best], UNKNOWN),
            "score": np.where(known, score, 0.0).astype(float),
            "ambiguous": known & (second > AMBIGUOUS),
        }
    )


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Language of every document of ``docs`` (``doc_id``, ``text``, ``lang``; others are ignored).

    The classifiers learn from a bounded sample of the rows where ``learn_from`` holds and ``lang`` is
    known. A prediction sees the text only. Returns ``doc_id``, ``held_out`` (not ``learn_from``),
    ``lang_pred`` (``und`` without any letter, or if there was nothing to learn from), ``score``
    (0 to 1) and ``ambiguous``.
    """
    labels = docs.where(learn_from & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, labels, DOCUMENTS_PER_LANGUAGE, MAX_CHARS)
    rows = docs.select("doc_id", (~learn_from).alias("held_out"), "text")
    if not len(sample):
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    model = fit_language_model(sample["text"], sample["label"].to_numpy(object))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = LanguageModel(**shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256].reset_index(drop=True)
                yield pd.concat([part[["doc_id", "held_out"]], predict_languages(fitted, part["text"].tolist())], axis=1)

    return rows.mapInPandas(predict, "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean")


def run_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table; a third of the documents is never learned from."""
    return identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.coalesce(remainder(3) != 1, F.lit(True)))
