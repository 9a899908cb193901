"""Quality scores learned from preference pairs (Bradley-Terry), cut at a quantile of the scores.

A text is described by how it is written (marks, capitals, repetition) and by
what it says: the shares of its words and word pairs, hashed to buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.rules import repeated_lines, repeated_words
from reelhouse.llm.text import Words, byte_hashes, mix, slices, utf8, words

_MARKS = [b"!", b"#*$%&<>", b"|", b".,;:?", b"0123456789", bytes(range(65, 91))]
STYLE = 13
BUCKETS = 512
FEATURES = STYLE + BUCKETS
_BINS = 1 << 14


def word_shares(found: Words) -> np.ndarray:
    """For each text, the share of its words and pairs of neighbouring words that fall into each bucket."""
    n, sizes = len(found.starts) - 1, np.diff(found.starts)
    of = np.repeat(np.arange(n), sizes)
    single = byte_hashes(found.vocabulary)[found.codes]
    inside = of[1:] == of[:-1]
    pairs = mix(single[:-1] * np.uint64(31) + single[1:])[inside]
    cells = np.concatenate([of, of[1:][inside]]) * BUCKETS + (np.concatenate([single, pairs]) % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(cells, minlength=n * BUCKETS).reshape(n, BUCKETS)
    return (counts / np.maximum(2 * sizes - 1, 1)[:, None]).astype(np.float32)


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares between 0 and 1 that describe each text: ``STYLE`` of how it is written, then its words; empty texts have 0."""
    raw, at = utf8(texts)
    found = words(texts)
    n = np.maximum(np.diff(found.starts), 1)
    data = np.frombuffer(raw, np.uint8)
    columns = []
    for marks in _MARKS:  # of each kind a word, at most 1
        is_mark = np.zeros(256, np.int32)
        is_mark[list(marks)] = 1
        sums = np.concatenate([[0], np.cumsum(is_mark[data])])
        columns.append(np.minimum(np.diff(sums[at]) / n, 1))
    sizes = pc.binary_length(found.vocabulary).to_numpy(zero_copy_only=False)[found.codes]
    columns.append(np.minimum(np.diff(np.concatenate([[0], np.cumsum(sizes)])[found.starts]) / n / 20, 1))
    same = np.concatenate([[0], np.cumsum(np.append(found.codes[1:] == found.codes[:-1], False))]) if len(found.codes) else np.zeros(1, int)
    columns.append(np.diff(same[found.starts]) / n)
    view, own = memoryview(raw), []
    for a, b, i, j in zip(at[:-1].tolist(), at[1:].tolist(), found.starts[:-1].tolist(), found.starts[1:].tolist()):
        codes, text = found.codes[i:j], bytes(view[a:b])
        own.append((repeated_words(codes) / max(j - i, 1), repeated_lines(text) / (text.count(b"\n") + 1)))
    repeated = np.array(own).reshape(-1, 2)
    columns += [repeated[:, 0], repeated[:, 1]]
    # That there is any of a thing tells apart more than how much there is.
    columns += [np.minimum(20 * columns[k], 1) for k in (0, 1, 2)]
    style = np.stack(columns, axis=1).astype(np.float32)
    return np.concatenate([style, word_shares(found)], axis=1)


@dataclass
class QualityModel:
    weights: np.ndarray
    cut: float
    scale: float
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; ``threshold`` is where the cut lies."""
        return 1 / (1 + np.exp(-np.clip((features @ self.weights - self.cut) * self.scale + self._at_cut, -30, 30)))

    def at(self, score: float) -> float:
        """The weighted sum of features that gets this score."""
        return (np.log(score / (1 - score)) - self._at_cut) / self.scale + self.cut

    @property
    def _at_cut(self) -> float:
        return np.log(self.threshold / (1 - self.threshold))


def best_cut(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The quantile of ``scores`` (ascending, with how many of each label have it) that parts the labels best, each label weighing the same."""
    passed = np.cumsum(bad) / max(bad.sum(), 1) - np.cumsum(good) / max(good.sum(), 1)
    best = int(passed[:-1].argmax()) if len(passed) > 1 else 0
    return float(scores[best:best + 2].mean())


def fit_preferences(features: np.ndarray, good: np.ndarray, threshold: float = 0.3, pairs: int = 100_000,
                    steps: int = 20, penalty: float = 1e-3, seed: int = 5) -> QualityModel:
    """Learn weights so that preferred documents of random (good, bad) pairs score higher.

    The loss is the logistic one on the difference of the pair's features.
    With one label only, every text scores above the threshold.
    """
    rng = np.random.default_rng(seed)
    wins, losses = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(wins) or not len(losses):
        return QualityModel(np.zeros(features.shape[1]), -0.9, 1.0, threshold)
    spread = features.std(axis=0) + 1e-3
    spread[STYLE:] *= 6  # many weak signals together weigh about as much as the few of style
    x = (features / spread).astype(np.float32)
    won, lost = rng.choice(wins, pairs), rng.choice(losses, pairs)

    def pull(by: np.ndarray) -> np.ndarray:
        """The mean of the pairs' feature differences, weighted ``by``."""
        return (np.bincount(won, by, len(x)) - np.bincount(lost, by, len(x))).astype(np.float32) @ x / pairs

    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method; each step is solved by conjugate gradients
        scores = x @ w.astype(np.float32)
        p = 1 / (1 + np.exp(np.clip(scores[won] - scores[lost], -30, 30)))
        rest = pull(p) - penalty * w
        step, way, size = np.zeros(len(w)), rest.copy(), rest @ rest
        enough = 1e-4 * size
        for _ in range(50):
            if size <= enough:
                break
            along = x @ way.astype(np.float32)
            bent = pull(p * (1 - p) * (along[won] - along[lost])) + penalty * way
            far = size / (way @ bent)
            step, rest = step + far * way, rest - far * bent
            size, before = rest @ rest, size
            way = rest + size / before * way
        w += step
        if np.abs(step).max() < 1e-3:
            break
    w /= spread
    scores = features @ w
    values, at = np.unique(scores, return_inverse=True)
    cut = best_cut(values, np.bincount(at, good), np.bincount(at, ~good))
    return QualityModel(w, cut, 4 / (scores.std() + 1e-9), threshold)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000, threshold: float = 0.3) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality) of whole texts.

    The weights are learned from at most ``max_rows`` labelled documents,
    chosen by a hash of doc_id; the cut is set by the scores of all labelled
    ones.  Null ids and labels are left out; of several labels for one doc_id
    the lowest counts.  Without labels of both kinds nothing is rejected.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def describe(batches):
        for batch in slices(batches, max_bytes=4 << 20):
            rows = [row.tobytes() for row in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "features"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_rows bounds it
            .select("quality", "text").mapInArrow(describe, "quality int, features binary").toPandas())
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, FEATURES)
    model = fit_preferences(features, rows["quality"].to_numpy() == 1, threshold)
    if not model.weights.any():
        return model
    bins = (quality_scores(documents, model).join(known, "doc_id")
            .groupBy(F.floor(F.col("score") * _BINS).alias("bin"))
            .agg(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.count("*").alias("all"))
            .orderBy("bin").toPandas())  # one row a bin
    good = bins["good"].to_numpy()
    cut = best_cut((bins["bin"].to_numpy() + 0.5) / _BINS, good, bins["all"].to_numpy() - good)
    return QualityModel(model.weights, model.at(cut), model.scale, threshold)


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1; higher: better) of every whole text; null counts as empty."""

    def judge(batches):
        for batch in slices(batches, max_bytes=4 << 20):
            scores = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` whose text scores at least the model's threshold, with all their columns."""

    def keep(batches):
        for batch in slices(batches, max_bytes=4 << 20):
            yield batch.filter(pa.array(model.score(text_features(batch.column("text"))) >= model.threshold))

    return documents.mapInArrow(keep, documents.schema)
