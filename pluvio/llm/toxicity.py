"""Toxic texts: a string-kernel support vector machine over words, with Nyström landmarks.

Words are compared by the letter sequences they share, in order but not
necessarily side by side, so an insult is still close to itself with letters
left out, doubled or put between.  A sentence's kernel value with a landmark
word is the sum over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from heapq import nlargest
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import join_ids, keep, map_texts, texts_of

SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

#: Labelled documents that the model is fitted on, at most, for each label.
FIT_DOCUMENTS = 1000

#: Letters of a shared sequence, and the stretch of a word that it may span.
LETTERS, SPAN = 3, 5

#: What each letter of the stretch costs.
DECAY = 0.7

#: The power that the kernel is raised to, and the value below which words do not count.
POWER, NEAR = 4, 0.45

#: How much more the beginning and the end of a word count than its middle.
EDGE = 3.0

#: What a sentence on the wrong side costs, against a wider margin.
COST = 1e4

#: Words remembered in each process.
REMEMBERED_WORDS = 200_000

EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SPELLED_OUT = re.compile(r"(?<!\w)\w(?:[ .\-_*]\w){3,}(?!\w)")


def words_of(text: str) -> set[str]:
    """Distinct words, lower-cased, without marks at their ends; spelled-out words are joined."""
    words = set(text.lower().split())
    words.update(re.sub(r"\W|_", "", m) for m in SPELLED_OUT.findall(text.lower()))
    return {w.strip(EDGES) for w in words}


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, hash and weight of every letter sequence; each word's weights have norm one.

    A word is read with a mark before and after it; sequences with a mark count
    ``EDGE`` times.  The weight falls with the stretch that the sequence spans.
    """
    letters = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    who, what, weight = [], [], []
    for rest in combinations(range(1, SPAN), LETTERS - 1):
        at = np.flatnonzero(np.arange(len(letters)) + rest[-1] < ends)
        code = letters[at]
        for step in rest:
            code = (code << np.uint64(21)) | letters[at + step]
        who.append(owner[at])
        what.append(code)
        outer = (letters[at] == 2) | (letters[at + rest[-1]] == 3)
        weight.append(DECAY ** (rest[-1] + 1) * np.where(outer, EDGE, 1.0))
    who, what, weight = map(np.concatenate, (who, what, weight))
    norm = np.sqrt(np.bincount(who, weight**2, len(words)))
    return who, what, weight / norm[who]


class Landmarks:
    """The Nyström map: kernel values with landmark words, made orthonormal.

    The kernel is the product of two words' shared sequences, raised to
    ``POWER`` so that only close words count.
    """

    def __init__(self, words: list[str]):
        who, what, weight = sequences(words)
        self.codes, column = np.unique(what, return_inverse=True)
        self.values = np.zeros((len(self.codes), len(words)))
        np.add.at(self.values, (column, who), weight)
        size, axes = np.linalg.eigh((self.values.T @ self.values) ** POWER)
        good = size > 1e-6 * size.max()
        self.root = axes[:, good] / np.sqrt(size[good])
        self.values = self.values.astype(np.float32)

    def map(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words that are close to a landmark, and their mapped values.

        All other words are less than ``NEAR`` to each landmark and count as zero.
        """
        near, mapped, size = [np.zeros(0, int)], [np.zeros((0, self.root.shape[1]))], len(self.codes)
        for at in range(0, len(words), 500):
            some = words[at : at + 500]
            who, what, weight = sequences(some)
            column = np.searchsorted(self.codes, what).clip(max=size - 1)
            same = self.codes[column] == what
            shared = np.bincount(who[same] * size + column[same], weight[same], len(some) * size)
            shared = shared.astype(np.float32).reshape(-1, size) @ self.values
            rows = np.flatnonzero(shared.max(axis=1) >= NEAR)
            near.append(at + rows)
            mapped.append(shared[rows].astype(float) ** POWER @ self.root)
        return np.concatenate(near), np.vstack(mapped)


def choose_landmarks(toxic: Counter, clean: Counter, share: float, most: int = 150) -> list[str]:
    """The words that most set toxic documents apart from clean ones.

    The counts are of documents that hold a word; ``share`` is how many toxic
    documents there are for each clean one.
    """
    telling = {w: n - 3 * share * clean[w] for w, n in toxic.items() if w}
    return sorted(telling, key=lambda w: (-telling[w], w))[:most] or ["-"]


class ToxicWords:
    """Scores words with the machine, and documents by their most toxic words."""

    def fit(self, toxic: list[str], clean: list[str]):
        held = [Counter(w for t in side for w in words_of(t)) for side in (toxic, clean)]
        self.landmarks = Landmarks(choose_landmarks(*held, len(toxic) / len(clean)))
        words = sorted(held[0].keys() | held[1].keys())
        near, mapped = self.landmarks.map(words)
        number = dict(zip([words[i] for i in near], range(len(near))))
        del held, words
        sentences = Counter()
        for side, label in ((toxic, 1.0), (clean, -1.0)):
            for sentence in (s for t in side for s in re.split(r"[.!?\n]+", t) if s.strip()):
                sentences[label, tuple(sorted(number[w] for w in words_of(sentence) if w in number))] += 1
        rows = np.array([mapped[list(held)].sum(axis=0, dtype=np.float32) for _, held in sentences])
        self._machine(rows, np.array([label for label, _ in sentences]), np.array(list(sentences.values())))
        self.known: dict[str, float] = {}
        features = np.array([f for side in (toxic, clean) for t in side for f in self.strongest([t])])
        self.known.clear()
        self._calibrate(features, np.repeat([1.0, 0.0], [len(toxic), len(clean)]))
        return self

    def _machine(self, rows: np.ndarray, labels: np.ndarray, times: np.ndarray, cost: float = COST, steps: int = 20):
        """A linear machine on the mapped sentences: squared hinge loss, both labels weighing the same.

        Sentences with the same telling words are one row, which counts ``times`` times.
        Newton's method: solve for the sentences inside the margin until these stay the same.
        """
        share = np.where(labels > 0, 0.5 / max(1, times[labels > 0].sum()), 0.5 / max(1, times[labels < 0].sum())) * cost * times
        x = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
        inside, normal = np.ones(len(x), bool), None
        for _ in range(steps):
            weighed = x[inside] * share[inside, None].astype(x.dtype)
            normal = np.linalg.solve(weighed.T @ x[inside] + np.eye(x.shape[1]), weighed.T @ labels[inside])
            before, inside = inside, labels * (x @ normal) < 1
            if (before == inside).all():
                break
        self.normal = normal[:-1]

    def strongest(self, texts: list[str]) -> list[list[float]]:
        """The scores of each text's three most toxic distinct words."""
        bags = [words_of(t) for t in texts]
        new = set().union(*bags) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set().union(*bags)
        words = list(new)
        near, mapped = self.landmarks.map(words)
        self.known.update(dict.fromkeys(words, 0.0))
        self.known.update(zip([words[i] for i in near], (mapped @ self.normal).tolist()))
        return [(nlargest(3, map(self.known.__getitem__, bag)) + [0.0] * 3)[:3] for bag in bags]

    def _calibrate(self, features: np.ndarray, labels: np.ndarray, steps: int = 50):
        """Logistic regression on the strongest words, by Newton's method."""
        self.centre, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = np.hstack([(features - self.centre) / self.scale, np.ones((len(features), 1))])
        self.line = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 0.5 * (1 + np.tanh(x @ self.line / 2))
            slope = x.T @ (p - labels) + 0.1 * self.line
            self.line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(self.line)), slope)

    def score(self, texts: list[str]) -> list[float]:
        features = (np.array(self.strongest(texts)) - self.centre) / self.scale
        return (0.5 * (1 + np.tanh((features @ self.line[:-1] + self.line[-1]) / 2))).tolist()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fit_documents: int = FIT_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicWords | None:
    """Fit on ``labels(doc_id, toxic)``: up to ``fit_documents`` of each label, chosen by a hash of the id.

    None if a label has no document.
    """
    order = F.xxhash64("doc_id")
    sides = [
        labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(order, "doc_id").limit(fit_documents)
        for label in (1, 0)
    ]
    chosen = keep(sides[0].union(sides[1]), "labelled")
    rows = join_ids(texts_of(docs, id_col, text_col), chosen, "inner").select("doc_id", "text", "toxic").collect()
    toxic, clean = ([r.text for r in sorted(rows) if r.toxic == label] for label in (1, 0))
    return ToxicWords().fit(toxic, clean) if toxic and clean else None


def toxicity_scores(docs: DataFrame, model: ToxicWords | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more toxic) of every whole text.

    Null texts are empty ones; rows without an id take no part.  Without a
    model every score is 0.
    """
    return map_texts(
        texts_of(docs, id_col, text_col),
        lambda ids, texts: {"doc_id": ids, "score": model.score(texts) if model else [0.0] * len(ids)},
        SCORES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicWords | None, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents that score below ``threshold``; all columns stay."""
    toxic = toxicity_scores(docs, model, id_col, text_col).where(F.col("score") >= threshold).select("doc_id").distinct()
    return join_ids(docs, keep(toxic, "toxic"), "left_anti", id_col)
