"""Document quality by attention over passages, learned from document labels only.

A long document can be fine but for one stretch of debris, or debris with one
good line. So every passage of a text is encoded, a gated attention decides how
much each passage counts, and the weighted passage representation is scored
(multiple-instance learning: only whole documents carry labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pressledger.llm.spans import GAPS, byte_set, find_words, text_slices
from pressledger.llm.tables import hash_fraction, held_out, read_table

PASSAGE_WORDS = 64
# The model is fitted on at most this many labelled documents, chosen by hash.
TRAINING_DOCUMENTS = 4000
# Scores from this value on count as good.
GOOD_FROM = 0.3

HIDDEN, GATE, STEPS, RATE, DECAY = 16, 8, 400, 0.02, 1e-4

# Byte classes whose share of a passage describes it.
CLASSES = [
    byte_set(b"abcdefghijklmnopqrstuvwxyz"),
    byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    byte_set(b"0123456789"),
    byte_set(b".,;:'\"()-"),
    byte_set(b"!?"),
    byte_set(b"|"),
    byte_set(b"#*$%&<>=+@^~_/\\{}[]`"),
    byte_set(bytes(range(0x80, 0x100))),
    byte_set(b"\n"),
]
FEATURES = len(CLASSES) + 7
WORD_BYTE = ~byte_set(GAPS)


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a slice of texts, and where each text's passages start.

    Passages are runs of 64 words; a text without words has one empty passage.
    """
    words = find_words(data, bounds, WORD_BYTE)
    n_words = np.bincount(words.text, minlength=len(bounds) - 1)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.cumsum(n_passages) - n_passages
    first_word = np.cumsum(n_words) - n_words
    within = np.arange(len(words.text)) - first_word[words.text]
    passage = first[words.text] + within // PASSAGE_WORDS
    total = int(n_passages.sum())
    out = np.zeros((total, FEATURES), np.float32)
    if not len(words.text):
        return out, first
    size = np.bincount(passage, minlength=total)
    opens = np.searchsorted(passage, np.flatnonzero(size))
    filled = np.flatnonzero(size)
    begins, ends = words.start[opens], words.end[np.append(opens[1:], len(passage)) - 1]
    span = (ends - begins).astype(np.float32)
    for i, members in enumerate(CLASSES):
        sums = np.concatenate(([0], np.cumsum(members[data], dtype=np.int64)))
        out[filled, i] = (sums[ends] - sums[begins]) / span
    n = len(CLASSES)
    length = (words.end - words.start).astype(np.float64)
    count = np.maximum(size, 1)
    mean = np.bincount(passage, length, total) / count
    out[:, n] = mean / 10
    out[:, n + 1] = np.sqrt(np.maximum(0, np.bincount(passage, length**2, total) / count - mean**2)) / 10
    order = np.lexsort((words.hash, passage))
    known = np.zeros(len(order), bool)
    known[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    out[:, n + 2] = np.bincount(passage[order], known, total) / count
    beside = np.zeros(len(passage), bool)
    beside[1:] = (words.hash[1:] == words.hash[:-1]) & (passage[1:] == passage[:-1])
    out[:, n + 3] = np.bincount(passage, beside, total) / count
    out[:, n + 4] = np.bincount(passage, length == 1, total) / count
    capital = (data[words.start] >= 65) & (data[words.start] <= 90)
    out[:, n + 5] = np.bincount(passage, capital, total) / count
    out[:, n + 6] = np.log1p(size) / 4
    return out, first


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the scorer."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def _forward(self, x: np.ndarray, first: np.ndarray, bag: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["shift"])
        a, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (a * g) @ w["weigh"]
        e = np.exp(e - np.maximum.reduceat(e, first)[bag])
        alpha = e / np.add.reduceat(e, first)[bag]
        z = np.add.reduceat(alpha[:, None] * h, first)
        return h, a, g, alpha, z, 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["bias"], -30, 30)))

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each document is good; ``first`` is where its passages start."""
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(features))))
        return self._forward((features - self.mean) / self.spread, first, bag)[-1]

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Minimise the cross-entropy of the document labels with Adam, all documents per step."""
        rng = np.random.default_rng(7)
        d = features.shape[1]
        shapes = {"encode": (d, HIDDEN), "shift": (HIDDEN,), "attend": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "weigh": (GATE,), "score": (HIDDEN,), "bias": ()}
        w = {k: np.asarray(rng.normal(0, 0.3, s) if k not in ("shift", "bias") else np.zeros(s)) for k, s in shapes.items()}
        model = cls(w, features.mean(0), features.std(0) + 1e-3)
        x = (features - model.mean) / model.spread
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        for step in range(1, STEPS + 1):
            h, a, g, alpha, z, p = model._forward(x, first, bag)
            ds = (p - labels) / len(labels)
            dz = (ds[:, None] * w["score"])[bag]
            dalpha = (h * dz).sum(1)
            de = alpha * (dalpha - np.add.reduceat(alpha * dalpha, first)[bag])
            da = de[:, None] * w["weigh"] * g * (1 - a**2)
            dg = de[:, None] * w["weigh"] * a * g * (1 - g)
            dh = (alpha[:, None] * dz + da @ w["attend"].T + dg @ w["gate"].T) * (1 - h**2)
            slopes = {"encode": x.T @ dh, "shift": dh.sum(0), "attend": h.T @ da, "gate": h.T @ dg, "weigh": (a * g).T @ de, "score": z.T @ ds, "bias": ds.sum()}
            for k, slope in slopes.items():
                slope = slope + DECAY * w[k]
                m, v = moment[k]
                moment[k] = m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
                w[k] = w[k] - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return model


@F.arrow_udf(BinaryType())
def passage_features(texts: pa.Array) -> pa.Array:
    """All passage features of each text, as 32-bit floats."""
    out = []
    for data, bounds in text_slices(texts):
        features, first = passages(data, bounds)
        out += [part.tobytes() for part in np.split(features, first[1:])]
    return pa.array(out, pa.binary())


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Learn from at most ``TRAINING_DOCUMENTS`` labelled documents that aren't held out; None without labels."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    chosen = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(hash_fraction("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", passage_features("text").alias("features"))
    sample = sorted(rows.collect())
    if not sample:
        return None
    bags = [np.frombuffer(row.features, np.float32).reshape(-1, FEATURES) for row in sample]
    sizes = np.array([len(bag) for bag in bags])
    return AttentionModel.fit(np.concatenate(bags).astype(np.float64), np.cumsum(sizes) - sizes, np.array([row.quality for row in sample], float))


def quality_score(model: AttentionModel | None):
    """A column function from text to its score; 0.5 for all texts where nothing could be learned."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            if model is None:
                yield pa.array(np.full(len(batch), 0.5))
                continue
            found = [model.score(*passages(data, bounds)) for data, bounds in text_slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    return score


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1), from the text alone.

    Null and empty texts are scored as one empty passage. Equal texts get equal
    scores.
    """
    return docs.withColumn("quality_score", quality_score(fit_quality_model(docs, labels))("text"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score ``GOOD_FROM`` or more, with their columns."""
    return docs.where(quality_score(fit_quality_model(docs, labels))("text") >= GOOD_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every stored document: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1: good)."""
    scored = score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
