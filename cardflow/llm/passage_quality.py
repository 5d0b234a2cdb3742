"""A document quality classifier by attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it. The document is cut into
passages of 64 words, an encoder turns each passage's figures (symbols, capitals, repeated
words, ...) into a vector, gated attention decides how much each passage counts, and the
weighted mean of the vectors gives the score. All weights are learned together from the
document labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 64
CLASSES = tuple(c.encode() for c in (ascii_uppercase, digits, punctuation, "#*$%&|<>", "!|", ".,"))
FIGURES = len(CLASSES) + 6


def passages(text: bytes | None) -> np.ndarray:
    """A row of figures for each passage, at least one; a text without words has one row of zeros."""
    words = (text or b"").split()
    rows = []
    for at in range(0, len(words), PASSAGE):
        part = words[at : at + PASSAGE]
        joined = b"".join(part)
        size, count = len(joined), len(part)
        same = sum(a == b for a, b in zip(part, part[1:], strict=False))
        rows.append([*(1 - len(joined.translate(None, c)) / size for c in CLASSES), len(set(part)) / count, same / count,
                     size / count / 10, min(size / count, 40) / 40, count / PASSAGE, 1.0])
    return np.array(rows or [[0.0] * FIGURES])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass(frozen=True)
class PassageModel:
    """``mean`` and ``spread`` scale the figures; the others are the weights of encoder, attention and score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, figures: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the passages of several documents; ``starts`` has each document's first passage."""
        w = self.weights
        x = np.clip((figures - self.mean) / self.spread, -5, 5)
        code = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
        weight = np.exp(np.clip((view * gate) @ w["attend"], -20, 20))
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        share = weight / np.add.reduceat(weight, starts)[of]
        mean = np.add.reduceat(share[:, None] * code, starts)
        return {"x": x, "code": code, "view": view, "gate": gate, "share": share, "of": of, "mean": mean,
                "score": _sigmoid(mean @ w["score"] + w["bias"])}

    def slopes(self, layers: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss for each weight."""
        w, (code, view, gate, share, of) = self.weights, (layers[k] for k in ("code", "view", "gate", "share", "of"))
        miss = (layers["score"] - labels) / len(labels)
        to_mean = miss[:, None] * w["score"]
        to_share = np.einsum("pk,pk->p", to_mean[of], code - layers["mean"][of])
        to_attend = share * to_share
        to_view = to_attend[:, None] * w["attend"] * gate * (1 - view**2)
        to_gate = to_attend[:, None] * w["attend"] * view * gate * (1 - gate)
        to_code = share[:, None] * to_mean[of] + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_x = to_code * (1 - code**2)
        return {"encode": layers["x"].T @ to_x, "shift": to_x.sum(axis=0), "view": code.T @ to_view, "gate": code.T @ to_gate,
                "attend": (view * gate).T @ to_attend, "score": layers["mean"].T @ miss, "bias": miss.sum(keepdims=True)}

    def score(self, text: bytes | None) -> float:
        return float(self.forward(passages(text), np.array([0]))["score"][0])


def fit(documents: list[tuple[np.ndarray, int]], rounds: int = 250, width: int = 12, decay: float = 1e-4) -> PassageModel:
    """Fit all weights to (figures of the passages, 0/1 label) with Adam. No documents: every score is 0.5."""
    rnd = np.random.default_rng(7)
    shapes = {"encode": (FIGURES, width), "shift": (width,), "view": (width, width), "gate": (width, width),
              "attend": (width,), "score": (width,), "bias": (1,)}
    if not documents:
        return PassageModel(np.zeros(FIGURES), np.ones(FIGURES), {k: np.zeros(s) for k, s in shapes.items()})
    figures = np.concatenate([d for d, _ in documents])
    labels = np.array([y for _, y in documents], float)
    starts = np.concatenate(([0], np.cumsum([len(d) for d, _ in documents])[:-1]))
    weights = {k: rnd.normal(0, 0.3, s) for k, s in shapes.items()}
    model = PassageModel(figures.mean(axis=0), figures.std(axis=0) + 1e-3, weights)
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for t in range(1, rounds + 1):
        for k, slope in model.slopes(model.forward(figures, starts), labels).items():
            slope = slope + decay * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            weights[k] -= 0.03 * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)
    return model


def learn(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> PassageModel:
    """Learn from whole texts of at most ``sample`` labelled documents, chosen by a hash of their ids."""

    @F.pandas_udf("array<double>")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([passages(t).ravel() for t in texts], dtype=object)

    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", encoded("text").alias("figures"), "quality").collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.figures))
    return fit([(np.array(r.figures).reshape(-1, FIGURES), int(r.quality)) for r in rows])


def score_documents(docs: DataFrame, model: PassageModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that its text is good.

    Only the text counts; null and empty texts are scored as one empty passage. Other columns are ignored.
    """

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.select("doc_id", scores(F.col("text").cast("binary")).alias("score"))
