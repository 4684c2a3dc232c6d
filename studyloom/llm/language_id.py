"""Language identification with interpolated Kneser-Ney character models.

One model of letter sequences of up to four letters for each language, counted
over all training documents. A text gets the language whose model gives it the
lowest cross-entropy per letter. Characters are folded to 64 classes, so the
models have a size limit that no corpus can exceed (64^4 sequences). Sequences
of four that occurred lie in one sorted array of codes, with a row of
probabilities for all languages; shorter ones fill whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import CHARS_PER_CALL, map_texts, slices

ORDER = 4
CLASSES = 64
UNKNOWN = "und"
NOT_LETTERS = bytes(32 if c < 128 and not chr(c).isalpha() else c for c in range(256))


def _fold_table() -> np.ndarray:
    """Classes of the characters: 0 blank, 1-26 a-z, others spread over 27-63."""
    points = np.arange(0x10000)
    table = (27 + points % 37).astype(np.int32)
    table[ord(" ")] = 0
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


FOLD = _fold_table()


def sequences(text: str | None) -> np.ndarray:
    """The codes of all runs of four classes in a text; empty for a text without a letter.

    Case is ignored, and everything between two ASCII letters or other
    characters counts as one blank.
    """
    words = (text or "").lower().encode().translate(NOT_LETTERS).decode().split()
    if not any(any(map(str.isalpha, word)) for word in words):
        return np.empty(0, np.int32)
    points = np.frombuffer(f"   {' '.join(words)} ".encode("utf-32-le"), "<u4")
    letters = FOLD[points & 0xFFFF]
    return ((letters[:-3] * CLASSES + letters[1:-2]) * CLASSES + letters[2:-1]) * CLASSES + letters[3:]


def count_sequences(docs: DataFrame) -> DataFrame:
    """``lang, code, n``: how often each language's documents hold each sequence."""
    def count(parts):
        for part in parts:
            texts, names = part.column(0).to_pylist(), np.array(part.column(1).to_pylist())
            for a, b in slices([len(t or "") for t in texts], CHARS_PER_CALL):
                for name in np.unique(names[a:b]):
                    mine = [sequences(texts[i]) for i in range(a, b) if names[i] == name]
                    code, n = np.unique(np.concatenate(mine), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([str(name)] * len(code)), pa.array(code.astype(np.int32)),
                         pa.array(n.astype(np.int64))], names=["lang", "code", "n"])

    return (docs.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, code int, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of all languages, and when a text fits none of them."""

    languages: list[str]
    codes: np.ndarray      # sorted sequences of four
    known: np.ndarray      # their log probabilities, a column for each language
    back: np.ndarray       # log weight of the shorter model by the first three classes
    shorter: np.ndarray    # log probabilities of the sequences of three
    limits: np.ndarray | None = None    # the highest plausible cross-entropy of each language

    def entropies(self, text: str | None) -> np.ndarray | None:
        """The cross-entropy per letter under each language; None without a letter."""
        codes = sequences(text)
        if not len(codes):
            return None
        codes = np.sort(codes)      # look-ups in order are several times faster
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = self.codes[at] == codes
        rare = codes[~found]
        hits = np.bincount(at[found])
        used = np.flatnonzero(hits)
        total = hits[used] @ self.known[used]
        total = total + (self.back[rare // CLASSES] + self.shorter[rare % CLASSES ** 3]).sum(axis=0)
        return -total / len(codes)

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The best language, a confidence from 0 to 1, and whether the text fits it."""
        found = self.entropies(text) if self.languages else None
        if found is None:
            return UNKNOWN, 0.0, False
        best = int(np.argmin(found))
        share = 1 / np.exp(np.minimum(20 * (found[best] - found), 0)).sum()
        return self.languages[best], float(share), bool(self.limits is None
                                                        or found[best] <= self.limits[best])


def _smooth(code: np.ndarray, n: np.ndarray, every: np.ndarray) -> tuple:
    """Interpolated Kneser-Ney probabilities from a language's sequences and their counts.

    Returns the log probabilities of the sequences in ``every`` (those of any
    language) and the tables for sequences not among them.
    """
    lower = np.full(1, 1 / CLASSES)
    size = CLASSES
    for order in range(1, ORDER):
        # a shorter sequence counts once for each class that was seen before it
        kinds = np.bincount(np.unique(code % (size * CLASSES)) % size, minlength=size)
        total = kinds.reshape(-1, CLASSES).sum(axis=1)
        off = _discount(kinds)
        room = off * (kinds.reshape(-1, CLASSES) > 0).sum(axis=1) / np.maximum(total, 1)
        room = np.where(total > 0, room, 1.0)
        share = np.maximum(kinds - off, 0) / np.repeat(np.maximum(total, 1), CLASSES)
        rest = lower if order > 1 else np.full(size, lower[0])
        lower = share + np.repeat(room, CLASSES) * np.tile(rest, size // len(rest))
        size *= CLASSES
    start = code // CLASSES
    total = np.bincount(start, n, CLASSES ** 3)
    off = _discount(n)
    room = np.where(total > 0, off * np.bincount(start, minlength=CLASSES ** 3)
                    / np.maximum(total, 1), 1.0)
    at = np.searchsorted(every, code)
    count = np.zeros(len(every))
    count[at] = np.maximum(n - off, 0)
    begin = every // CLASSES
    known = count / np.maximum(total[begin], 1) + room[begin] * lower[every % CLASSES ** 3]
    return np.log(known), np.log(room), np.log(lower)


def _discount(counts: np.ndarray) -> float:
    """What is taken off each count for unseen sequences."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


def train_language_model(docs: DataFrame, learn: Column | None = None) -> LanguageModel:
    """Count all documents that have a ``lang`` and may be learned from, and smooth the counts.

    All these documents also set the limit beyond which a text is held to fit no
    language: the cross-entropy that one in a hundred of a language's own texts
    exceeds, and a tenth more.
    """
    taught = docs.where("lang is not null")
    taught = taught if learn is None else taught.where(learn)
    counts = count_sequences(taught).toPandas().sort_values(["lang", "code"])
    names = sorted(counts["lang"].unique())
    if not names:
        none = np.empty((0, 0))
        return LanguageModel([], np.empty(0, np.int32), none, none, none)
    every = np.unique(counts["code"].to_numpy())
    parts = [_smooth(mine["code"].to_numpy(), mine["n"].to_numpy(), every)
             for _, mine in counts.groupby("lang")]
    known, back, shorter = (np.stack(x, axis=1).astype(np.float32) for x in zip(*parts))
    model = LanguageModel(names, every, known, back, shorter)

    def own(texts):
        found = [model.entropies(t) for t in texts]
        return {"e": [None if e is None else e.tolist() for e in found]}

    place = F.array_position(F.lit(names), F.col("lang")).cast("int")
    seen = (map_texts(taught, ["lang"], "text", "e array<double>", own).where("e is not null")
            .groupBy("lang").agg(F.percentile_approx(F.get("e", place - 1), 0.99).alias("most")))
    most = {r["lang"]: r["most"] for r in seen.toLocalIterator()}
    limits = np.array([1.1 * most[name] for name in names])
    return LanguageModel(names, every, known, back, shorter, limits)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",),
                    text_column: str = "text") -> DataFrame:
    """Return ``keep``, ``lang_pred``, ``score`` and ``fits`` for every row of ``docs``.

    ``lang_pred`` is the closest learned language, or ``und`` for a text that is
    null or has no letter. ``score`` is the language's share among all. ``fits``
    is false where even the closest language is implausible; callers that want
    such texts rejected filter on it. Rows with null or repeated ids are judged
    like all others.
    """
    def judge(texts):
        rows = [model.judge(t) for t in texts]
        return dict(zip(("lang_pred", "score", "fits"), map(list, zip(*rows))))

    return map_texts(docs, list(keep), text_column,
                     "lang_pred string, score double, fits boolean", judge)
