"""Quality rules: counts of a text, and a sequence model that marks its boilerplate lines.

A linear-chain conditional random field labels each line as content or
boilerplate from the line's own look (symbols, capitals, repeated words ...)
and from its neighbours' labels. The share of characters in content lines
decides whether the document is kept. The field is trained here, on documents
that carry a quality label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_texts
from .samples import labelled_sample

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
MIN_CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(65, 91))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
DIGITS = b"0123456789"
N_FEATURES = 10
CHAIN = 40      # lines of a training text that are fitted as one chain


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
    order = np.argsort(rolled)
    same = rolled[order[1:]] == rolled[order[:-1]]
    twice = order[np.r_[False, same] | np.r_[same, False]]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def line_features(lines: list[bytes]) -> tuple[np.ndarray, int]:
    """A row of features for each line with a word, and how many lines repeat an earlier one."""
    seen: set[bytes] = set()
    rows, repeats = [], 0
    for line in lines:
        words = line.split()
        if not words:
            continue
        n = len(line)
        again = line in seen
        repeats += again
        seen.add(line)
        rows.append((
            1.0,
            (n - len(line.translate(None, SYMBOLS))) / n,
            (n - len(line.translate(None, CAPITALS))) / n,
            (n - len(line.translate(None, DIGITS))) / n,
            (n - len(line.translate(None, MARKS))) / n,
            1 - len(set(words)) / len(words),
            1.0 if len(words) < 5 else 0.0,
            1.0 if words[-1][-1] in b".!?" else 0.0,
            float(again),
            n))
    features = np.array(rows, np.float64).reshape(-1, N_FEATURES)
    return features, repeats


@dataclass(frozen=True)
class LineModel:
    """Weights of a chain of two labels: 0 boilerplate, 1 content."""

    emit: np.ndarray     # features (without the length) by label
    step: np.ndarray     # previous label by label

    def content(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a document's lines (Viterbi)."""
        scores = (features[:, :-1] @ self.emit).tolist()
        (s00, s01), (s10, s11) = self.step.tolist()
        back, (a, b) = [], scores[0]
        for x, y in scores[1:]:
            to0, to1 = b + s10 > a + s00, b + s11 > a + s01
            back.append((to0, to1))
            a, b = x + (b + s10 if to0 else a + s00), y + (b + s11 if to1 else a + s01)
        label = b >= a
        labels = [label]
        for to in reversed(back):
            label = to[label]
            labels.append(label)
        return np.array(labels[::-1], bool)

    def content_share(self, features: np.ndarray) -> float:
        """The share of the characters that lie in content lines (0 without lines)."""
        if not len(features):
            return 0.0
        size = features[:, -1]
        return float(size[self.content(features)].sum() / size.sum())


def _fit(texts: list[np.ndarray], labels: list[np.ndarray], steps: int = 100) -> LineModel:
    """Maximise the likelihood of the labels: forward and backward sums over all texts at once."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    long = len(texts[order[0]])
    x = np.zeros((long, len(texts), N_FEATURES - 1))
    y = np.zeros((long, len(texts)), int)
    for k, i in enumerate(order):
        x[:len(texts[i]), k], y[:len(texts[i]), k] = texts[i][:, :-1], labels[i]
    live = np.array([sum(len(t) > j for t in texts) for j in range(long)])
    there = np.arange(len(texts)) < live[:, None]
    true = np.eye(2)[y] * there[..., None]
    seen_emit = np.einsum("tdf,tdl->fl", x, true)
    seen_step = np.einsum("tda,tdb->ab", true[:-1], true[1:])
    emit, step = np.zeros((N_FEATURES - 1, 2)), np.zeros((2, 2))
    moments = [np.zeros_like(emit), np.zeros_like(step), np.zeros_like(emit), np.zeros_like(step)]
    total = there.sum()
    for n in range(1, steps + 1):
        score = x @ emit
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, long):
            k = live[t]
            ahead[t, :k] += np.logaddexp(ahead[t - 1, :k, 0, None] + step[0],
                                         ahead[t - 1, :k, 1, None] + step[1])
        for t in range(long - 2, -1, -1):
            k = live[t + 1]
            after = score[t + 1, :k] + behind[t + 1, :k]
            behind[t, :k] = np.logaddexp(after[:, :1] + step[:, 0], after[:, 1:] + step[:, 1])
        whole = np.logaddexp(*np.moveaxis(ahead[0] + behind[0], -1, 0))
        share = np.exp(ahead + behind - whole[None, :, None]) * there[..., None]
        pair = np.exp(ahead[:-1, :, :, None] + step + (score + behind)[1:, :, None, :]
                      - whole[None, :, None, None]) * there[1:, :, None, None]
        slopes = [(seen_emit - np.einsum("tdf,tdl->fl", x, share)) / total - 1e-4 * emit,
                  (seen_step - pair.sum(axis=(0, 1))) / total - 1e-4 * step]
        for i, (weight, slope) in enumerate(zip((emit, step), slopes)):
            moments[i] = 0.9 * moments[i] + 0.1 * slope
            moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope ** 2
            weight += 0.2 * (moments[i] / (1 - 0.9 ** n)) / (
                np.sqrt(moments[i + 2] / (1 - 0.99 ** n)) + 1e-8)
    return LineModel(emit, step)


def _chains(rows: np.ndarray) -> list[np.ndarray]:
    """Cut the lines of a text into consecutive chains, which keeps the padded arrays small."""
    return [rows[i:i + CHAIN] for i in range(0, len(rows), CHAIN)]


def train_line_model(docs: DataFrame, labels: DataFrame, rows: int = 2000) -> LineModel:
    """Fit the line model on at most ``rows`` documents with a quality label.

    Lines have no labels of their own: those of good documents count as
    content and those of poor ones as boilerplate at first. Poor documents also
    hold sound lines, so a second fit takes the first one's labels for them.
    All lines of a training document are learned from.
    Without labels of both kinds every line counts as content.
    """
    sample = labelled_sample(docs, labels, "quality", rows)

    def features(texts):
        return {"x": [line_features((t or "").encode().split(b"\n"))[0].tobytes() for t in texts]}

    found = map_texts(sample, ["doc_id", "label"], "text", "x binary", features)
    found = [(r["label"], np.frombuffer(r["x"]).reshape(-1, N_FEATURES))
             for r in found.orderBy("doc_id").toLocalIterator() if r["x"]]
    if len({label for label, _ in found}) < 2:
        return LineModel(np.outer(np.eye(N_FEATURES - 1)[0], [-1.0, 1.0]), np.zeros((2, 2)))
    texts = [chain for _, x in found for chain in _chains(x)]

    def fit(lines):
        return _fit(texts, [chain for labels in lines for chain in _chains(labels)])

    model = fit([np.full(len(x), label) for label, x in found])
    return fit([np.ones(len(x), int) if label else model.content(x).astype(int)
                for label, x in found])


def judge_text(text: str | None, model: LineModel) -> tuple:
    """The counts and verdict of one text, in the order of ``RESULT``."""
    data = (text or "").encode()
    words = data.split()
    chars = len(text or "") - (len(data) - len(data.translate(None, BLANKS)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    features, repeats = line_features(data.split(b"\n"))
    again = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * again > MAX_REPEAT_PERCENT * len(words)
    share = model.content_share(features)
    return (len(words), chars, symbols, repeats, again, failed,
            not failed and share >= MIN_CONTENT_SHARE, share)


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, content_share double")


def quality_rules(docs: DataFrame, model: LineModel, keep: tuple[str, ...] = ("doc_id",),
                    text_column: str = "text") -> DataFrame:
    """Return the columns ``keep``, counts and the verdict ``kept`` for every row of ``docs``.

    A text is rejected if it has under 20 words, if over 30 % of its words lie
    in repeated passages of eight words, or if under half of its characters lie
    in content lines. A null text counts as empty and is rejected. Rows with
    null or repeated ids are judged like all others.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]

    def judge(texts):
        rows = [judge_text(t, model) for t in texts]
        return dict(zip(names, map(list, zip(*rows))))

    return map_texts(docs, list(keep), text_column, RESULT, judge)
