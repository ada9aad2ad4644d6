"""Grading documents by ordinal regression over hashed text.

A cumulative-link model shares one weight per text feature between all
grades and separates the grades by ordered thresholds:
``P(grade >= k) = sigmoid(score - threshold_k)``. It is fitted on a bounded
sample of rated documents and then grades every document in one pass without
a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import checkpointed, small_batches, text_of

#: Feature slots of the hashed text.
SLOTS = 1 << 20
#: Standard deviations by which a feature's documents must differ from all others.
LEAST_CONTRAST = 3.5


def features(text: str) -> list[int]:
    """The distinct hashed features of a text; none for a text without words.

    They are its words without case and outer punctuation, the beginnings of
    longer words (which inflected forms share), the punctuation around words,
    words in capitals, and how often words and lines repeat for a text of that
    length.
    """
    words = text.split()
    if not words:
        return []
    distinct = set(words)
    found = set()
    for word in distinct:
        core = word.strip(string.punctuation)
        lower = core.lower()
        found.add(lower)
        if len(lower) > 4:
            found.add("\5" + lower[:4])
            found.add("\5" + lower[:5])
        if core != word:
            found.add("\1" + word.replace(core, " ", 1) if core else "\1" + word[:4])
        if len(core) > 2 and core.isupper():
            found.add("\2")
    lines = text.splitlines()
    size = min(len(words).bit_length(), 16)
    found.add(f"\3{size}:{10 * len(distinct) // len(words)}")
    found.add(f"\4{min(len(lines), 8)}:{5 * len(set(lines)) // max(1, len(lines))}")
    return sorted({crc32(x.encode("utf-8", "surrogatepass")) % SLOTS for x in found})


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the chosen slots (ascending) and the ascending thresholds of grades 1, 2, ..."""

    slots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """``P(grade >= k)`` for k = 1, 2, ...; zero for a text without words."""
        found = np.array(features(text), dtype=np.int64)
        if not len(found):
            return np.zeros(len(self.thresholds))
        score = 0.0
        if len(self.slots):
            at = np.minimum(np.searchsorted(self.slots, found), len(self.slots) - 1)
            score = self.weights[at[self.slots[at] == found]].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def fit_ordinal(samples: Iterable[tuple[list[int], int]], slots: list[int], grades: int,
                steps: int = 400, penalty: float = 2e-5, rate: float = 0.05) -> OrdinalModel:
    """Fit the shared weights and ordered thresholds by gradient steps (Adam).

    ``samples`` holds positions in ``slots`` and the grade, 0 to ``grades - 1``.
    Without samples every document gets even odds at each threshold.
    """
    samples = list(samples)
    rows = np.repeat(np.arange(len(samples)), [len(x) for x, _ in samples])
    cols = np.fromiter((c for x, _ in samples for c in x), np.int64, len(rows))
    grade = np.array([g for _, g in samples], dtype=np.int64)
    n, d, k = len(samples), len(slots), grades - 1
    reached = (grade[:, None] > np.arange(k)).astype(float)
    share = np.clip(reached.mean(axis=0), 0.01, 0.99) if n else np.full(k, 0.5)
    first = -np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(first), 0.05))
    theta = np.concatenate([np.zeros(d), first[:1], gaps])
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    order = np.argsort(np.array(slots, dtype=np.int64))
    for step in range(1, steps + 1 if n else 0):
        weights = theta[:d]
        cuts = theta[d] + np.concatenate([[0.0], np.cumsum(np.exp(theta[d + 1 :]))])
        score = np.bincount(rows, weights[cols], n)
        cumulative = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
        bounds = np.hstack([np.ones((n, 1)), cumulative, np.zeros((n, 1))])
        i = np.arange(n)
        mass = np.maximum(bounds[i, grade] - bounds[i, grade + 1], 1e-9)
        slope = bounds * (1 - bounds)
        by_score = (slope[i, grade + 1] - slope[i, grade]) / mass / n
        by_cut = np.zeros((n, k + 2))
        by_cut[i, grade] += slope[i, grade] / mass / n
        by_cut[i, grade + 1] -= slope[i, grade + 1] / mass / n
        by_cut = by_cut[:, 1:-1].sum(axis=0)
        tail = by_cut[::-1].cumsum()[::-1]
        gradient = np.concatenate([np.bincount(cols, by_score[rows], d) + penalty * weights, tail[:1], tail[1:] * np.exp(theta[d + 1 :])])
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        theta = theta - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    cuts = theta[d] + np.concatenate([[0.0], np.cumsum(np.exp(theta[d + 1 :]))])
    return OrdinalModel(np.array(slots, dtype=np.int64)[order], theta[:d][order], cuts)


def train(docs: DataFrame, ratings: DataFrame, grades: int = 3, sample_rows: int = 20_000, n_slots: int = 256) -> OrdinalModel:
    """Fit the model on rated documents.

    ``ratings`` has ``doc_id`` and an integer ``grade`` from 0; rows with a null
    in either are skipped. At most ``sample_rows`` ratings are used, chosen by
    a hash of their id. For each threshold the ``n_slots`` features that tell
    best which documents on its lower side also pass it keep a weight, if they
    occur in 5 documents or more and hardly differ by chance. So what is gathered for the fit is bounded,
    however long the documents are.
    """
    small_batches(docs.sparkSession)
    rated = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
    rated = rated.filter(F.col("grade").between(0, grades - 1)).orderBy(F.xxhash64("doc_id"), "grade").limit(sample_rows)

    @F.pandas_udf("array<int>")
    def slots_of(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    texts = docs.select("doc_id", text_of(docs).alias("text"))
    sample = texts.join(F.broadcast(rated), "doc_id").select("grade", slots_of("text").alias("slots"))
    sample = checkpointed(sample)
    chosen: list[int] = []
    for k in range(1, grades):
        below = sample.filter(F.col("grade") >= k - 1).select((F.col("grade") >= k).cast("int").alias("passes"), "slots")
        share = below.agg(F.avg("passes")).first()[0]
        if not share or share == 1:
            continue
        by_slot = below.select("passes", F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("*").alias("n"), F.sum("passes").alias("s"))
        contrast = F.abs(F.col("s") - F.col("n") * F.lit(share)) / F.sqrt(F.col("n") * F.lit(share * (1 - share)))
        chosen += [r.slot for r in by_slot.filter((F.col("n") >= 5) & (contrast >= LEAST_CONTRAST)).orderBy(contrast.desc(), "slot").limit(n_slots).collect()]
    chosen = list(dict.fromkeys(chosen))
    place = {slot: i for i, slot in enumerate(chosen)}
    kept = F.array_intersect("slots", F.lit(chosen).cast("array<int>"))
    return fit_ordinal((([place[s] for s in r.slots], r.grade) for r in sample.select("grade", kept.alias("slots")).toLocalIterator()), chosen, grades)


def graded(text: Column, model: OrdinalModel) -> Column:
    """A struct of ``expected_grade`` and ``top_probability`` (of the highest grade)."""

    @F.pandas_udf("expected_grade double, top_probability double")
    def of(texts: pd.Series) -> pd.DataFrame:
        tails = np.array([model.tails(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_probability": tails[:, -1]})

    return of(text)


def grade_documents(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id, expected_grade, top_probability, keep``.

    ``keep`` is true if the highest grade has at least the probability
    ``least``. A text without words (null, empty, blank) has grade 0 and is
    not kept. Repeated rows get the same grade each; an empty table gives an
    empty result.
    """
    small_batches(docs.sparkSession)
    scored = docs.select("doc_id", graded(text_of(docs), model).alias("g"))
    return scored.select("doc_id", "g.expected_grade", "g.top_probability", (F.col("g.top_probability") >= least).alias("keep"))


def select_documents(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``grade_documents`` keeps, columns as given."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), graded(text_of(docs), model).alias("g"))
    return rows.filter(F.col("g.top_probability") >= least).select("row.*")
