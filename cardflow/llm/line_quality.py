"""Quality rules over labelled lines: a conditional random field marks content and boilerplate.

Every line with a word gets yes-or-no features (many symbols, mostly capitals, repeated
words, table bars, ...). A linear-chain conditional random field scores labels from the
features and from pairs of neighbouring lines, and Viterbi decoding finds the best
labelling of the whole document. A document stays if enough of its words lie in content
lines and it passes two base rules: at least 20 words, and no more than 30% of them in
passages of eight words that the text repeats.

The weights are fitted to a bounded sample of documents with a quality label, all of whose
lines take the document's label. They start from, and are pulled towards, ``PRIOR``, which
is also what holds when there is nothing to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
#: Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
#: Weight of each feature for "content" before any data is seen, and that of keeping the previous line's label.
PRIOR = {"any": 1.5, "symbols": -2.0, "capitals": -2.0, "repeats": -2.0, "bars": -2.0, "digits": -1.0,
         "seen": -1.0, "ends": 0.5, "long": 0.5, "same": 0.5}
FEATURES = list(PRIOR)[:-1]


@dataclass(frozen=True)
class LineModel:
    """Weights of the features for the label "content", and of two neighbouring lines with one label."""

    weights: tuple[float, ...] = tuple(PRIOR[f] for f in FEATURES)
    same: float = PRIOR["same"]


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """For each line with a word its features and its number of words; and how many such lines repeat an earlier one."""
    rows, sizes, seen = [], [], set()
    repeated = 0
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, chars = len(words), len(line)
        again = line in seen
        repeated += again
        seen.add(line)
        rows.append((True, 20 * (chars - len(line.translate(None, SYMBOLS))) > chars,
                     2 * (chars - len(line.translate(None, ascii_uppercase.encode()))) > chars,
                     size > 5 and 2 * len(set(words)) < size, b"|" in line,
                     5 * (chars - len(line.translate(None, digits.encode()))) > chars,
                     again, line.rstrip()[-1:] in (b".", b"!", b"?"), size >= 8))
        sizes.append(size)
    return np.array(rows, bool).reshape(-1, len(FEATURES)), np.array(sizes, np.int64), repeated


def decode_lines(features: np.ndarray, model: LineModel) -> np.ndarray:
    """The best labelling of a document's lines (Viterbi): whether each is content."""
    scores = (features @ np.array(model.weights)).tolist()
    content, boilerplate, back = 0.0, 0.0, []
    for score in scores:
        stay_content, stay_boilerplate = content + model.same >= boilerplate, boilerplate + model.same >= content
        back.append((stay_content, stay_boilerplate))
        content, boilerplate = (score + (content + model.same if stay_content else boilerplate),
                                boilerplate + model.same if stay_boilerplate else content)
    labels, label = [], content >= boilerplate
    for stay_content, stay_boilerplate in reversed(back):
        labels.append(label)
        label = label if (stay_content if label else stay_boilerplate) else not label
    return np.array(labels[::-1], bool)


def _expected(scores: np.ndarray, real: np.ndarray, same: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "content" for each line, and of one label for each line and the next, by forward-backward."""
    rows, steps = scores.shape
    step = np.array([[same, 0.0], [0.0, same]])
    emit = np.stack([np.zeros_like(scores), scores], axis=2) * real[:, :, None]
    ahead, behind = np.zeros((rows, steps, 2)), np.zeros((rows, steps, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(1, steps):
        moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1)
        ahead[:, t] = np.where(real[:, t, None], moved + emit[:, t], ahead[:, t - 1])
    for t in range(steps - 2, -1, -1):
        moved = np.logaddexp.reduce(step + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(real[:, t + 1, None], moved, 0.0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
    content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total) * real
    pair = sum(np.exp(ahead[:, :-1, k] + same + emit[:, 1:, k] + behind[:, 1:, k] - total) for k in (0, 1))
    return content, pair * real[:, 1:]


def fit_lines(documents: list[tuple[list[int], int]], rounds: int = 150, pull: float = 3.0, stretch: int = 40) -> LineModel:
    """Fit the weights to documents given as feature masks of their lines and a 0/1 label.

    Likelihood ascent with the pull of a normal prior. Long documents are fitted in stretches of lines.
    """
    parts = [(masks[i:i + stretch], y) for masks, y in documents for i in range(0, len(masks), stretch)]
    if not parts:
        return LineModel()
    bits = np.zeros((len(parts), stretch), np.int64)
    real = np.zeros(bits.shape, bool)
    for row, (masks, _) in enumerate(parts):
        bits[row, : len(masks)], real[row, : len(masks)] = masks, True
    x = (bits[:, :, None] >> np.arange(len(FEATURES)) & 1).astype(float)
    y = np.array([label for _, label in parts])[:, None] * real
    prior = np.array([*LineModel().weights, PRIOR["same"]])
    theta, speed = prior.copy(), np.full(len(prior), 1e-8)
    for _ in range(rounds):
        content, pair = _expected(x @ theta[:-1], real, theta[-1])
        slope = np.append(np.einsum("rt,rtf->f", y - content, x), (real[:, 1:] - pair).sum()) - pull * (theta - prior)
        speed += slope**2
        theta += 0.5 * slope / np.sqrt(speed)
    # Labels of whole documents say nothing about where a label changes, so the link stays at most as strong as a feature.
    return LineModel(tuple(theta[:-1].tolist()), float(np.clip(theta[-1], 0.0, 2.0)))


def learn_lines(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> LineModel:
    """Fit the line labels to at most ``sample`` labelled documents, chosen by a hash of their ids."""

    @F.pandas_udf("array<int>")
    def masks(texts: pd.Series) -> pd.Series:
        powers = 1 << np.arange(len(FEATURES))
        return pd.Series([line_features(t)[0] @ powers for t in texts], dtype=object)

    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("doc_id", masks("text").alias("masks"), "quality").collect()
    return fit_lines([(r.masks, int(r.quality)) for r in sorted(rows, key=lambda r: (r.doc_id, r.masks, r.quality)) if r.masks])


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """How many words lie in windows of ``window`` words that the text holds at least twice."""
    size = len(words) - window + 1
    if size < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(size, np.uint64)
    for k in range(window):
        mixed = (mixed ^ codes[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    depth = np.zeros(len(words) + 1, np.int64)
    twice = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    depth[twice] += 1
    depth[twice + window] -= 1
    return int(np.count_nonzero(np.cumsum(depth)))


def assess(text: bytes, model: LineModel, content_share: float = 0.5) -> tuple:
    words = text.split()
    features, sizes, repeated = line_features(text)
    again = repeated_words(words)
    content = int(sizes[decode_lines(features, model)].sum()) if words else 0
    failed = len(words) < 20 or 100 * again > 30 * len(words)
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            repeated, again, failed, content, not failed and content >= content_share * len(words))


def verdict(text: Column, model: LineModel, content_share: float = 0.5) -> Column:
    """The figures and the decision for a text, as a struct; a null text counts as empty."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, content_words long, kept boolean")
    def assessed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([assess(t, model, content_share) for t in texts], columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_words", "kept"])

    return assessed(F.coalesce(text, F.lit("")).cast("binary"))


def quality_report(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, content_words, kept).

    One row for every row of ``docs``, repeated ones included; other columns are ignored. Texts without
    words (null, empty, only white space) fail the base rules.
    """
    return docs.select("doc_id", verdict(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def keep_good(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    return docs.where(verdict(docs["text"], model)["kept"])
