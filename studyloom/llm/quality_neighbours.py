"""Quality scores by a vote of the nearest labelled documents.

Documents are compared by latent-semantic vectors: weighted counts of terms,
projected on the main directions of a labelled sample. Terms are a text's words
and the shapes of its letter triples (which letters are capitals, digits or
symbols); a few terms say how much the text repeats its words. The labelled
vectors are few enough to send to every executor, so each document is compared
with all of them, in blocks, and the nearest vote with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame

from .batches import map_texts
from .samples import labelled_sample

WORD_TERMS, SHAPE_TERMS, REPEAT_TERMS = 4096, 4096, 16
TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS
REPEAT_WEIGHT = 3.0
NEIGHBOURS = 15
GOOD_FROM = 0.3
BLOCK = 512


def _shapes() -> np.ndarray:
    """The class of each byte: letters by case, digits, blanks, other scripts; marks stay apart."""
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    shape = np.zeros(256, np.int64)
    shape[ord("a"):ord("z") + 1], shape[ord("A"):ord("Z") + 1], shape[ord("0"):ord("9") + 1] = 1, 2, 3
    shape[128:] = 1
    shape[10] = 4
    shape[marks] = 5 + np.arange(len(marks)) % 11
    return shape


SHAPES = _shapes()


def term_weights(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a text and the logarithms of their counts."""
    data = (text or "").encode()
    words = data.split()
    found = np.zeros(TERMS)
    if words:
        hashed = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_TERMS
        found[:WORD_TERMS] = np.bincount(hashed, minlength=WORD_TERMS)
        shape = SHAPES[np.frombuffer(data, np.uint8)]
        if len(shape) > 2:
            code = (shape[:-2] * 16 + shape[1:-1]) * 16 + shape[2:]
            found[WORD_TERMS:-REPEAT_TERMS] = np.bincount(code, minlength=SHAPE_TERMS)
        # words that repeat are told by distinct words against what a text of this length has
        share = len(set(words)) / len(words) ** 0.9
        found[TERMS - REPEAT_TERMS + min(int(share * REPEAT_TERMS / 2), REPEAT_TERMS - 1)] = 1
    terms = np.flatnonzero(found)
    return terms, np.log1p(found[terms])


@dataclass(frozen=True)
class QualityModel:
    """The projection to latent directions and the labelled vectors of the sample."""

    project: np.ndarray    # terms by directions, weighted by how rare a term is
    vectors: np.ndarray    # labelled documents, of length 1
    labels: np.ndarray
    prior: float           # the score of texts without terms

    def embed(self, texts: list[str | None]) -> np.ndarray:
        """Vectors of length 1 (0 for texts without words)."""
        out = np.zeros((len(texts), self.project.shape[1]), np.float32)
        for i, text in enumerate(texts):
            terms, weights = term_weights(text)
            out[i] = weights @ self.project[terms]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of good labels among the nearest vectors, weighted by similarity."""
        out = np.full(len(texts), self.prior)
        if not len(self.vectors):
            return out
        k = min(NEIGHBOURS, len(self.vectors))
        for i in range(0, len(texts), BLOCK):
            mine = self.embed(texts[i:i + BLOCK])
            alike = mine @ self.vectors.T
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0) ** 4 + 1e-9
            vote = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
            there = mine.any(axis=1)
            out[i:i + BLOCK][there] = vote[there]
        return np.clip(out, 0, 1)


def train_quality_model(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                        rows: int = 3000, directions: int = 64) -> QualityModel:
    """Build the vectors from at most ``rows`` documents whose label may be learned from.

    Texts without words score 0, as do all texts if there are no labels.
    """
    sample = map_texts(
        labelled_sample(docs, labels, "quality", rows, learn), ["doc_id", "label"], "text",
        "terms array<int>, weights array<double>",
        lambda texts: dict(zip(("terms", "weights"), map(list, zip(*[
            [x.tolist() for x in term_weights(t)] for t in texts])))))
    found = [r for r in sample.orderBy("doc_id").toLocalIterator() if r["terms"]]
    if not found:
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1)), np.zeros(0), 0.0)
    x = np.zeros((len(found), TERMS), np.float32)
    for i, r in enumerate(found):
        x[i, r["terms"]] = r["weights"]
    rare = np.log((1 + len(found)) / (1 + (x > 0).sum(axis=0))) + 0.1
    rare[-REPEAT_TERMS:] *= REPEAT_WEIGHT
    x *= rare.astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    # a few rounds of subspace iteration find the main directions
    base = np.random.default_rng(5).standard_normal((TERMS, min(directions, len(found))))
    for _ in range(6):
        base, _ = np.linalg.qr(x.T @ (x @ base.astype(np.float32)))
    vectors = x @ base
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return QualityModel((rare[:, None] * base).astype(np.float32), vectors.astype(np.float32),
                        np.array([float(r["label"]) for r in found]), 0.0)


def quality_scores(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",),
                    text_column: str = "text") -> DataFrame:
    """Return ``keep``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) for every row of ``docs``.

    Whole texts are read. Null texts and texts without words score 0; rows with
    null or repeated ids are scored like all others.
    """
    def judge(texts):
        score = model.scores(texts)
        return {"score": score, "predicted": (score >= GOOD_FROM).astype(np.int32)}

    return map_texts(docs, list(keep), text_column, "score double, predicted int", judge)
