"""Text quality from trusted positives and unlabelled text (non-negative PU learning)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import keep, map_texts, texts_of

FEATURES = pa.schema([("doc_id", pa.int64()), ("features", pa.list_(pa.float32()))])
SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

#: ASCII characters whose share of a text is a feature of its own.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n"

#: Documents of either kind that the model is fitted on, at most.
FIT_DOCUMENTS = 8000


def text_features(text: str) -> list[float]:
    """Shares of characters by kind, word lengths, and how much words and lines repeat."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, size = text.split(), max(1, len(raw))
    lines = [line for line in text.split("\n") if line]
    total = max(1, len(words))
    letters = counts[65:91].sum() + counts[97:123].sum()
    pairs = sum(map(str.__eq__, words, words[1:]))
    return [
        *(counts[list(MARKS)] / size),
        counts[65:91].sum() / max(1, letters),
        counts[48:58].sum() / size,
        counts[128:].sum() / size,
        counts[:32].sum() / size,
        len(words) / size,
        np.log1p(len(words)),
        len(set(words)) / total,
        len(set(words)) / total**0.8,
        pairs / total,
        len(set(lines)) / max(1, len(lines)),
        len(lines) / total,
        max(map(len, words), default=0) / size,
    ]


class PositiveUnlabelled:
    """An additive logistic model over feature bins, fitted with the non-negative unbiased risk."""

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, bins: int = 16, prior: float | None = None):
        both = np.vstack([positive, unlabelled])
        self.edges = np.unique(np.quantile(both, np.linspace(0, 1, bins + 1)[1:-1], axis=0), axis=0)
        p, u = self._binned(positive), self._binned(unlabelled)
        self.prior = prior or 0.5
        if not prior and min(len(p), len(u)) > 1:
            self._descend(p[::2], u[::2])
            self.prior = self._estimated_prior(self.decide(p[1::2]), self.decide(u[1::2]))
        self._descend(p, u)
        return self

    def _binned(self, features: np.ndarray) -> np.ndarray:
        """For each feature the number of its bin, counted through all features."""
        bins = (features[:, :, None] > self.edges.T[None]).sum(axis=2)
        return bins + np.arange(features.shape[1]) * (len(self.edges) + 1)

    def decide(self, binned: np.ndarray) -> np.ndarray:
        return self.weights[binned].sum(axis=1) + self.bias

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that a text is of the positive kind."""
        return _logistic(self.decide(self._binned(features)))

    def _descend(self, p: np.ndarray, u: np.ndarray, steps: int = 600, rate: float = 0.05, decay: float = 1e-3):
        """Adam on prior * R_p(+) + max(0, R_u(-) - prior * R_p(-)), with the logistic loss.

        When the second part turns negative, the step goes the other way along
        it, which keeps the model from explaining unlabelled positives away.
        """
        size = self.edges.shape[1] * (len(self.edges) + 1)
        self.weights, self.bias = np.zeros(size), 0.0
        mean, square = np.zeros(size + 1), np.zeros(size + 1)
        for step in range(1, steps + 1):
            at_p, at_u = self.decide(p), self.decide(u)
            negative = np.logaddexp(0, at_u).mean() - self.prior * np.logaddexp(0, at_p).mean()
            up = _logistic(at_u) / len(u)
            down = -self.prior * _logistic(at_p) / len(p)
            plus = self.prior * (_logistic(at_p) - 1) / len(p)
            on_p, on_u = (plus + down, up) if negative >= 0 else (-down, -up)
            slope = np.append(
                np.bincount(p.ravel(), np.repeat(on_p, p.shape[1]), size)
                + np.bincount(u.ravel(), np.repeat(on_u, u.shape[1]), size) + decay * self.weights,
                on_p.sum() + on_u.sum(),
            )
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights -= move[:-1]
            self.bias -= move[-1]

    @staticmethod
    def _estimated_prior(p: np.ndarray, u: np.ndarray) -> float:
        """The share of positives among the unlabelled, from texts that the model has not seen.

        Above any cut, the unlabelled hold at least this share of the
        positives' tail, and just this share where only positives score so
        high: the least ratio, each with its sampling error added.
        """
        cuts = np.quantile(p, np.linspace(0.02, 0.5, 25))
        above_p, above_u = ((scores[:, None] >= cuts).mean(axis=0) for scores in (p, u))
        ratios = above_u / above_p
        error = ratios * np.sqrt((1 - above_p) / (above_p * len(p)) + (1 - above_u) / (np.maximum(above_u, 1e-9) * len(u)))
        return float(np.clip((ratios + error).min(), 0.02, 0.98))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def quality_scores(
    docs: DataFrame,
    trusted: DataFrame,
    fit_documents: int = FIT_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text.

    ``trusted(doc_id)`` lists good documents.  The model sees the features of
    up to ``fit_documents`` of them and as many other documents as unlabelled
    text, chosen by a hash of the id; no other label is used.  Null texts are
    empty ones; rows without an id take no part.  Without a trusted document
    every score is 0.5.
    """

    def measured(ids: list[int], batch: list[str]) -> dict:
        return {"doc_id": ids, "features": [text_features(t) for t in batch]}

    features = keep(map_texts(texts_of(docs, id_col, text_col), measured, FEATURES), "features")
    good = keep(trusted.select("doc_id").distinct(), "trusted")

    def sample(how: str) -> np.ndarray:
        rows = features.join(good, "doc_id", how).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)
        return np.array([r.features for r in rows.select("features").collect()], float)

    positive, unlabelled = sample("left_semi"), sample("left_anti")
    model = PositiveUnlabelled().fit(positive, unlabelled) if len(positive) and len(unlabelled) else None

    def score(batches):
        for batch in batches:
            values = batch["features"].flatten().to_numpy().astype(float).reshape(batch.num_rows, -1)
            scores = model.score(values) if model and len(values) else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], schema=SCORES)

    return features.mapInArrow(score, from_arrow_schema(SCORES))
