"""Scores documents for quality from the lines they consist of.

A linear-chain conditional random field labels every line good or bad from features of the line and
its neighbours, and from the label of the line before. The chance of each line being bad, from the
forward-backward algorithm, is averaged over the document by line length.

Only documents are labelled. Lines first take their document's label; lines of bad documents that look
like those of good ones are then relabelled before the field is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.samples import labelled_sample, remainder
from tarmac.llm.text_hash import SPACED, encoded, word_hashes

DOCUMENTS_PER_LABEL = 1500
MAX_CHARS = 20_000
KEEP_FROM = 0.3

_EDGES = np.array([0.001, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.8])
_BINS = len(_EDGES) + 1
_MEASURES = 8
# Columns of one line's features: its own measures, then those of the lines before and after.
_WIDTH = 3 * _MEASURES * _BINS

# Kinds of bytes: 0 small letter or beyond ASCII, 1 capital, 2 digit, 3 space, 4 common mark, 5 other mark.
_KINDS = np.array(
    [
        0 if b >= 128 or 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b <= 32 else 4 if chr(b) in ",.;:'\"-()?" else 5
        for b in range(256)
    ],
    np.int64,
)


@dataclass
class QualityModel:
    """Line feature weights for good, the label-to-label weights, and the document score's slope and offset."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float


def line_features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indexes of every line, line lengths in bytes, and the index of each text's first line."""
    split = [t.split(b"\n") for t in encoded(texts)]
    lines = [line for own in split for line in own]
    first = np.concatenate(([0], np.cumsum([len(own) for own in split]))).astype(np.int64)
    length = np.array([len(line) for line in lines], np.int64)
    kinds = _KINDS[np.frombuffer(b"".join(lines), np.uint8)]
    count = np.bincount(np.repeat(np.arange(len(lines)) * 6, length) + kinds, minlength=6 * len(lines)).reshape(-1, 6)
    words, begin = word_hashes(lines, SPACED)
    n_words = np.diff(begin)
    repeats = np.concatenate(([False], words[1:] == words[:-1])) if len(words) else np.zeros(0, bool)
    repeats[begin[:-1][n_words > 0]] = False
    repeated = np.diff(np.concatenate(([0], np.cumsum(repeats)))[begin])
    size, letters = np.maximum(length, 1), np.maximum(count[:, 0] + count[:, 1], 1)
    measures = np.stack(
        [
            count[:, 1] / letters,
            count[:, 2] / size,
            count[:, 3] / size,
            count[:, 4] / size,
            count[:, 5] / size,
            repeated / np.maximum(n_words, 1),
            np.minimum(size / np.maximum(n_words, 1) / 20, 1),
            np.minimum(n_words / 100, 1),
        ],
        axis=1,
    )
    own = np.searchsorted(_EDGES, measures, side="right") + np.arange(_MEASURES) * _BINS
    # A first line is its own neighbour before, a last line its own after.
    at = np.arange(len(lines))
    before, after = at - 1, at + 1
    before[first[:-1]] = first[:-1]
    after[first[1:] - 1] = first[1:] - 1
    shift = _MEASURES * _BINS
    return np.concatenate((own, own[before] + shift, own[after] + 2 * shift), axis=1), length + 1, first


def chain_marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of good for each line, and of each pair of labels at its step from the line before.

    ``scores`` is each line's weight for good over bad. All texts advance together, line by line, with
    the longest first, so a text that has ended drops out at the end of the array.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    even = np.exp(np.stack((-np.clip(scores, -30, 30) / 2, np.clip(scores, -30, 30) / 2), axis=1))
    step = np.exp(moves)
    forward, backward = np.empty_like(even), np.ones_like(even)
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for t, n in enumerate(alive.tolist()):
        at = start[:n] + t
        reached = even[at] if t == 0 else (forward[at - 1] @ step) * even[at]
        forward[at] = reached / reached.sum(1, keepdims=True)
    for t in range(len(alive) - 1, 0, -1):
        at = start[: alive[t]] + t
        left = (even[at] * backward[at]) @ step.T
        backward[at - 1] = left / left.sum(1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(1)
    inner = np.ones(len(scores), bool)
    inner[first[:-1]] = False
    now = np.flatnonzero(inner)
    pairs = forward[now - 1][:, :, None] * step * (even[now] * backward[now])[:, None, :]
    return good, pairs / pairs.sum((1, 2), keepdims=True)


def _ascend(features, target, weight, rounds: int = 150) -> np.ndarray:
    """Logistic regression of line labels on line features alone."""
    weights, scale = np.zeros(_WIDTH), np.full(_WIDTH, 1e-6)
    for _ in range(rounds):
        slope = weight * (target - 1 / (1 + np.exp(-np.clip(weights[features].sum(1), -30, 30))))
        gradient = np.bincount(features.ravel(), np.repeat(slope, features.shape[1]), _WIDTH) - 1e-3 * weights
        scale += gradient**2
        weights += 0.3 * gradient / np.sqrt(scale)
    return weights


def _bad_share(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean chance of bad over a text's lines, by length."""
    return np.add.reduceat((1 - good) * length, first[:-1]) / np.add.reduceat(length, first[:-1])


def fit_quality_model(texts, labels) -> QualityModel:
    """Fits the field to documents labelled 1 (good) or 0, and the document score to its marginals."""
    labels = np.asarray(labels, float)
    if not len(labels):
        return QualityModel(np.zeros(_WIDTH), np.zeros((2, 2)), 0.0, 0.0)
    features, length, first = line_features(texts)
    document = np.repeat(np.arange(len(labels)), np.diff(first))
    share = length / np.add.reduceat(length, first[:-1])[document]
    target = labels[document]
    alone = weights = _ascend(features, target, share)
    # A bad document keeps the lines that look worst as bad, whatever the others look like.
    look = 1 / (1 + np.exp(-np.clip(alone[features].sum(1), -30, 30)))
    worst = np.minimum.reduceat(look, first[:-1])[document]
    target = np.where((target == 0) & (look > 0.5) & (look > worst), 1.0, target)

    moves, scale, scale_moves = np.zeros((2, 2)), np.full(_WIDTH, 1e-6), np.full((2, 2), 1e-6)
    inner = np.ones(len(target), bool)
    inner[first[:-1]] = False
    now = np.flatnonzero(inner)
    label = target.astype(int)
    seen = np.zeros((len(now), 2, 2))
    seen[np.arange(len(now)), label[now - 1], label[now]] = 1
    for _ in range(60):
        good, pairs = chain_marginals(weights[features].sum(1), first, moves)
        gradient = np.bincount(features.ravel(), np.repeat(share * (target - good), features.shape[1]), _WIDTH) - 1e-3 * weights
        scale += gradient**2
        weights = weights + 0.2 * gradient / np.sqrt(scale)
        change = ((seen - pairs) * share[now][:, None, None]).sum(0) - 1e-2 * moves
        scale_moves += change**2
        moves += 0.1 * change / np.sqrt(scale_moves)

    bad = _bad_share(chain_marginals(weights[features].sum(1), first, moves)[0], length, first)
    slope, offset = 4.0, 1.0
    for _ in range(30):  # Newton steps for the chance of good, given the bad share
        p = 1 / (1 + np.exp(-np.clip(offset - slope * bad, -30, 30)))
        error, spread = labels - p, p * (1 - p) + 1e-6
        hessian = np.array([[spread.sum() + 0.1, -(spread * bad).sum()], [-(spread * bad).sum(), (spread * bad**2).sum() + 0.1]])
        step = np.linalg.solve(hessian, [error.sum() - 0.1 * offset, -(error * bad).sum() - 0.1 * slope])
        offset, slope = offset + np.clip(step[0], -2, 2), slope + np.clip(step[1], -2, 2)
    return QualityModel(weights, moves, float(slope), float(offset))


def score_quality_texts(model: QualityModel, texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's score and its share of bad lines."""
    features, length, first = line_features(texts)
    good, _ = chain_marginals(model.weights[features].sum(1), first, model.moves)
    bad = _bad_share(good, length, first)
    return 1 / (1 + np.exp(-np.clip(model.offset - model.slope * bad, -30, 30))), bad


def _learn(docs: DataFrame, labels: DataFrame, learn_from: Column):
    """A broadcast model, learned from a bounded sample of the labelled documents where ``learn_from`` holds."""
    known = labels.where(learn_from).select("doc_id", F.col("quality").alias("label"))
    sample = labelled_sample(docs, known, DOCUMENTS_PER_LABEL, MAX_CHARS)
    model = fit_quality_model(sample["text"].tolist(), sample["label"].to_numpy())
    return docs.sparkSession.sparkContext.broadcast(vars(model))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Quality of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); a bounded sample of those where ``learn_from`` holds is
    learned from. Returns ``doc_id``, ``held_out`` (not ``learn_from``), ``score`` (0 to 1), ``predicted`` (1 from
    0.3) and ``bad_share``, the share of the text in bad lines. An empty or missing text is one empty line.
    """
    shared = _learn(docs, labels, learn_from)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = QualityModel(**shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                scores, bad = score_quality_texts(fitted, part["text"])
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "held_out": part["held_out"].to_numpy(),
                        "score": scores,
                        "predicted": (scores >= KEEP_FROM).astype(np.int32),
                        "bad_share": bad,
                    }
                )

    return docs.select("doc_id", (~learn_from).alias("held_out"), "text").mapInPandas(
        score, "doc_id long, held_out boolean, score double, predicted int, bad_share double"
    )


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted to be bad; learns from all ``labels``.

    Each row is judged by its own text, also where ``doc_id`` is missing or occurs more than once.
    """
    model = _learn(docs, labels, F.lit(True))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = QualityModel(**model.value)
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(texts), 1000):
                scores, _ = score_quality_texts(fitted, texts[at : at + 1000].to_pylist())
                yield batch.slice(at, 1000).filter(pa.array(scores >= KEEP_FROM))

    return docs.mapInArrow(keep, docs.schema)


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table; a fifth of the labels is never learned from."""
    tables = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(*tables, F.coalesce(remainder(5) != 0, F.lit(True)))
