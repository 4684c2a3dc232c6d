"""Toxicity scores from a support vector machine with a subsequence string kernel.

The kernel compares two words by the triples of letters they share in order,
gaps allowed but weighted down, so an insult is still met when letters were
inserted into it; punctuation inside a word is dropped beforehand. The machine
works on similarities to a set of landmark words (the Nyström method). As the
kernel is a sum over triples, the trained machine folds into one weight for
each triple, and scoring a word takes a few look-ups for each letter.

A text is judged by its two worst words. Only whole texts are labelled, so
training alternates between picking the worst word of each toxic text and
fitting the machine to tell those words from the words of clean texts. Words
that many toxic and hardly any clean texts have are always among the former.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from heapq import nlargest
from sys import intern

import numpy as np
from pyspark.sql import Column, DataFrame

from .batches import map_texts
from .samples import labelled_sample

PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
GAPS = ((1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1))
DECAY = 0.5
LETTERS = 64     # size of the folded alphabet; 0 pads, 1 and 2 mark a word's start and end
TOXIC_FROM = 0.7
FLOOR = -3.0
# Log odds from which a word is held for a possible cause of its texts' toxic label.
SUSPECT_ODDS = 1.6
# Log odds from which a word that marks this many toxic texts is a cause beyond doubt.
SURE_ODDS, SURE_TEXTS = 4.0, 5


def text_words(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, without ASCII punctuation."""
    data = (text or "").lower().encode().translate(None, PUNCTUATION)
    return set(data.decode().split())


def _widths(words: list[str]):
    """Cut the words into groups of like length: positions and a common width."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = 8
    while len(words) and (sizes > width // 2).any() or width == 8:
        mine = np.flatnonzero((sizes <= width) & ((sizes > width // 2) | (width == 8)))
        for i in range(0, len(mine), max(1, 400_000 // width)):
            yield mine[i:i + max(1, 400_000 // width)], width
        width *= 2


def _triples(words: list[str], width: int, fold: np.ndarray):
    """For each kind of gap: its weight and the codes of the words' letter triples."""
    points = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    letters = np.zeros((len(words), width + 2), np.int32)
    letters[:, 0] = 1
    letters[:, 1:-1] = fold[np.minimum(points, len(fold) - 1)]
    ends = np.fromiter(map(len, words), np.int64, len(words)) + 1
    letters[np.arange(len(words)), ends] = 2
    for a, b in GAPS:
        if (span := a + b) < letters.shape[1]:
            last = letters[:, span:]
            code = (letters[:, :-span] * LETTERS + letters[:, a:a + last.shape[1]]) * LETTERS + last
            yield DECAY ** (span - 2), np.where(last > 0, code, 0)


def _sizes(words: list[str]) -> np.ndarray:
    """Length-dependent norms that keep long words from scoring higher."""
    n = np.fromiter(map(len, words), np.float64, len(words)) + 2
    return np.sqrt(sum(np.maximum(n - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in GAPS) + 1e-9)


def _profile(word: str, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a word's letter triples and their values, which the word's length evens out."""
    found = [(code[code > 0], decay) for decay, code in _triples([word], len(word), fold)]
    value = np.repeat([decay for _, decay in found], [len(code) for code, _ in found])
    return np.concatenate([code for code, _ in found]), value / _sizes([word])


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each letter triple, and how a text's worst words map to a probability."""

    fold: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    line: tuple = (0.0, 0.0, -3.0)

    def words(self, words: list[str]) -> np.ndarray:
        """The machine's output for each word: above 0 on the toxic side."""
        out = np.zeros(len(words))
        for at, width in _widths(words):
            some = [words[i] for i in at]
            total = sum(decay * self.weights[code].sum(axis=1)
                        for decay, code in _triples(some, width, self.fold))
            out[at] = total / _sizes(some) + self.bias
        return out

    def texts(self, texts: list[set[str]]) -> np.ndarray:
        """The outputs for the two worst words of each text, ``FLOOR`` where there are none."""
        distinct = list(set().union(*texts))
        known = dict(zip(distinct, self.words(distinct).tolist()))
        get = known.__getitem__
        worst = np.array([(nlargest(2, map(get, t)) + [FLOOR, FLOOR])[:2] for t in texts])
        return np.maximum(worst.reshape(-1, 2), FLOOR)

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(worst @ self.line[:2] + self.line[2], -30, 30)))


def _fold(counts: Counter) -> np.ndarray:
    """The most frequent characters get a code of their own, all others share the last."""
    fold = np.full(0x3000, LETTERS - 1, np.int32)
    fold[0] = 0
    common = sorted((c for c in counts if ord(c) < 0x2FFF), key=lambda c: (-counts[c], c))
    for i, c in enumerate(common[:LETTERS - 4]):
        fold[ord(c)] = i + 3
    return fold


def _machine(words: list[str], texts: np.ndarray, fold: np.ndarray, landmarks: int,
             cost: float = 3.0) -> tuple[np.ndarray, float]:
    """Fit the machine on similarities to landmark words; fold it into triple weights.

    ``texts`` says of how many toxic texts a word is the worst, 0 for clean words.
    """
    toxic = texts > 0
    pick = np.random.default_rng(7)
    chosen = np.concatenate([pick.permutation(np.flatnonzero(toxic == side))[:landmarks // 2]
                             for side in (True, False)])
    # an even draw may miss the causes of most texts, so these are added
    most = np.argsort(-texts, kind="stable")[:landmarks // 4]
    chosen = np.union1d(chosen, most[toxic[most]])
    marks = [_profile(words[i], fold) for i in chosen]
    table = np.zeros(LETTERS ** 3, np.float32)      # of one landmark at a time
    alike = np.zeros((len(words), len(marks)))
    for at, width in _widths(words):
        some = [words[i] for i in at]
        codes = list(_triples(some, width, fold))
        for k, (code, value) in enumerate(marks):
            np.add.at(table, code, value)
            alike[at, k] = sum(decay * table[c].sum(axis=1) for decay, c in codes)
            table[code] = 0
        alike[at] /= _sizes(some)[:, None]
    values, vectors = np.linalg.eigh((alike[chosen] + alike[chosen].T) / 2)
    sound = values > 1e-6 * values.max()
    root = vectors[:, sound] / np.sqrt(values[sound])
    x = np.c_[alike @ root, np.ones(len(words))]
    y = np.where(toxic, 1.0, -1.0)
    weight = np.where(toxic, texts * len(y) / (2 * texts.sum()), len(y) / (2 * (~toxic).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(25):      # Newton steps of the squared hinge loss
        inside = y * (x @ w) < 1
        z = x[inside] * weight[inside, None]
        new = np.linalg.solve(z.T @ x[inside] + np.eye(len(w)) / cost, z.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights = np.zeros(LETTERS ** 3)
    for share, (code, value) in zip(root @ w[:-1], marks):
        np.add.at(weights, code, share * value)
    return weights.astype(np.float32), float(w[-1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                         rows: int = 4000, landmarks: int = 240) -> ToxicityModel:
    """Fit the model on at most ``rows`` documents whose ``toxic`` label may be learned from.

    Without labels of both kinds the model gives every text the same low score.
    """
    sample = map_texts(labelled_sample(docs, labels, "toxic", rows, learn), ["doc_id", "label"],
                       "text", "words array<string>",
                       lambda texts: {"words": [sorted(text_words(t)) for t in texts]})
    found = [(bool(r["label"]), set(map(intern, r["words"]))) for r in sample.orderBy("doc_id").toLocalIterator()]
    # every third document is kept back, to map the machine's output to a probability
    checked = [(label, words) for i, (label, words) in enumerate(found) if i % 3 == 0 and words]
    bad, good = [[words for i, (label, words) in enumerate(found)
                  if label is side and words and i % 3] for side in (True, False)]
    in_bad, in_good = Counter(), Counter()
    for texts, counts in ((bad, in_bad), (good, in_good)):
        for words in texts:
            counts.update(words)
    letters = Counter()
    for word in in_good:
        letters.update(word)
    fold = _fold(letters)
    none = ToxicityModel(fold, np.zeros(LETTERS ** 3, np.float32))
    if not bad or not good or len({label for label, _ in checked}) < 2:
        return none
    clean, pick = sorted(in_good), np.random.default_rng(11)
    odds = {w: np.log((n + 0.1) / len(bad)) - np.log((in_good[w] + 0.5) / len(good))
            for w, n in in_bad.items()}
    sure = [w for w, n in in_bad.items() if n >= SURE_TEXTS and odds[w] > SURE_ODDS]
    # a text counts once, however many of them it has
    share = sum(not words.isdisjoint(sure) for words in bad) / max(sum(in_bad[w] for w in sure), 1)
    sure = Counter({w: max(1, round(share * in_bad[w])) for w in sure})
    worst = Counter(max(words, key=lambda w: (odds[w], w)) for words in bad) | sure
    hard: list[str] = []
    for _ in range(6):
        random = [clean[i] for i in pick.permutation(len(clean))[:5000]]
        common = [w for w, _ in in_good.most_common(1000)]
        rest = sorted(set(random + common + hard) - set(worst))
        words = sorted(worst) + rest
        if not rest:
            return none
        model = ToxicityModel(fold, *_machine(words, np.array([worst[w] for w in words]), fold,
                                              landmarks))
        known = dict(zip(clean, model.words(clean)))
        hard = sorted(clean, key=lambda w: -known[w])[:1500]
        suspects = [w for w in in_bad if odds[w] > SUSPECT_ODDS]
        known = dict(zip(suspects, model.words(suspects)))
        # a word seen in one text only must resemble the causes found so far
        worst = Counter(max(mine, key=lambda w: (known[w] + 0.1 * odds[w], w)) for words in bad
                        if (mine := [w for w in words if known.get(w, -1) > 0])) | sure or worst
    x = model.texts([words for _, words in checked])
    y = np.array([label for label, _ in checked], float)
    scale, line = np.c_[x, np.ones(len(x))], np.zeros(3)
    # toxic texts are rare, and missing one costs more than a false alarm
    weight = np.where(y == 1, 3.0, 1.0)
    for _ in range(50):      # logistic regression of the label on the worst words
        p = 1 / (1 + np.exp(-np.clip(scale @ line, -30, 30)))
        bend = (scale * (weight * p * (1 - p))[:, None]).T @ scale + 1e-1 * np.eye(3)
        line = line + np.linalg.solve(bend, scale.T @ (weight * (y - p)) - 1e-1 * line)
    return ToxicityModel(fold, model.weights, model.bias, tuple(line.tolist()))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",),
                    text_column: str = "text") -> DataFrame:
    """Return ``keep``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) for every row of ``docs``.

    Whole texts are read. Null and empty texts get the lowest score; rows with
    null or repeated ids are scored like all others.
    """
    def judge(texts):
        score = model.probability(model.texts([text_words(t) for t in texts]))
        return {"score": score, "predicted": (score >= TOXIC_FROM).astype(np.int32)}

    return map_texts(docs, list(keep), text_column, "score double, predicted int", judge)
