"""Language identification in two steps: the family first, then the language within it.

Texts are described by their letter trigrams. Linear support vector machines,
one for each pair of families and one for each pair of languages of the same
family, vote; telling Spanish from French then needs only what sets those two
apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pressledger.llm.spans import byte_set, text_slices
from pressledger.llm.tables import hash_fraction, held_out, read_table, stored

UNDETERMINED = "und"
# The machines are fitted on at most this many documents of each language, chosen by hash.
TRAINING_DOCUMENTS = 400
BUCKETS = 2048

# ISO 639-1 codes by language family; a language that isn't listed is a family of its own.
FAMILIES = {
    "Germanic": "en de nl af sv da no nb nn is fy lb yi",
    "Romance": "fr es it pt ro ca gl oc",
    "Slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "Baltic": "lt lv",
    "Celtic": "ga gd cy br",
    "Uralic": "fi et hu",
    "Turkic": "tr az kk uz tk ky",
    "Semitic": "ar he mt am",
    "Indo-Aryan": "hi ur bn pa mr gu ne si",
    "Iranian": "fa ps ku tg",
    "Dravidian": "ta te kn ml",
    "Malayo-Polynesian": "id ms tl jv su",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTERS = byte_set(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)))
_AS_LETTER = np.where(_LETTERS, np.arange(256), 32).astype(np.uint32)


def trigram_profiles(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text: counts of hashed byte trigrams, scaled to length 1. Non-letters count as spaces."""
    n = len(bounds) - 1
    if len(data) < 3:
        return np.zeros((n, BUCKETS), np.float32)
    letters = _AS_LETTER[data]
    code = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)
    text = np.repeat(np.arange(n), np.diff(bounds))
    whole = text[:-2] == text[2:]
    cell = text[:-2][whole] * BUCKETS + (code[whole] >> np.uint32(21))
    counts = np.sqrt(np.bincount(cell, minlength=n * BUCKETS).reshape(n, BUCKETS)).astype(np.float32)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def fit_linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, passes: int = 20) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, by dual coordinate descent; ``y`` is -1 or 1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    weights, dual = np.zeros(x.shape[1]), np.zeros(len(x))
    curvature = (x**2).sum(1) + 0.5 / cost
    rng = np.random.default_rng(3)
    for _ in range(passes):
        for i in rng.permutation(len(x)):
            slope = y[i] * (x[i] @ weights) - 1 + dual[i] * 0.5 / cost
            new = max(0.0, dual[i] - slope / curvature[i])
            if new != dual[i]:
                weights += (new - dual[i]) * y[i] * x[i]
                dual[i] = new
    return weights


@dataclass
class Machines:
    """One-versus-one machines over some classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> Machines:
        classes = sorted(set(names))
        found = []
        for a, b in combinations(classes, 2):
            rows = (names == a) | (names == b)
            found.append(fit_linear_svm(x[rows], np.where(names[rows] == a, 1.0, -1.0)))
        return cls(classes, np.array(found).reshape(len(found), x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class and how sure it is (0 to 1): most duels won, then the larger margins."""
        votes = np.zeros((len(x), len(self.classes)))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        least = np.full((len(x), len(self.classes)), np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            m = margins[:, k]
            votes[:, a] += (m > 0) + np.tanh(m) / 1e3
            votes[:, b] += (m <= 0) - np.tanh(m) / 1e3
            least[:, a], least[:, b] = np.minimum(least[:, a], m), np.minimum(least[:, b], -m)
        best = votes.argmax(1)
        return best, 1 / (1 + np.exp(-3 * np.clip(least[np.arange(len(x)), best], -10, 10)))


@dataclass
class LanguageModel:
    """Machines between families and, for each family, between its languages."""

    families: Machines
    languages: dict[str, Machines]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY_OF.get(code, code) for code in languages])
        return cls(Machines.fit(x, family), {f: Machines.fit(x[family == f], languages[family == f]) for f in sorted(set(family))})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each profile."""
        names, scores = np.full(len(x), UNDETERMINED, object), np.zeros(len(x))
        family, sure = self.families.predict(x)
        for i, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, within = self.languages[name].predict(x[rows])
                names[rows] = np.array(self.languages[name].classes, object)[best]
                scores[rows] = sure[rows] * within
        return names, scores


@F.arrow_udf(BinaryType())
def text_profile(texts: pa.Array) -> pa.Array:
    """Trigram profile of each lower-cased text, as 32-bit floats."""
    return pa.array([row.tobytes() for data, bounds in text_slices(texts) for row in trigram_profiles(data, bounds)], pa.binary())


def fit_language_model(docs: DataFrame) -> LanguageModel | None:
    """Learn from at most ``TRAINING_DOCUMENTS`` documents of each ``lang``; None if no document names one."""
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()).select("doc_id", "lang", hash_fraction("doc_id").alias("_draw"))
    sizes = known.groupBy("lang").count()
    near = known.join(sizes, "lang").where(F.col("_draw") < 1.5 * TRAINING_DOCUMENTS / F.col("count"))
    order = Window.partitionBy("lang").orderBy("_draw", "doc_id")
    places = near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= TRAINING_DOCUMENTS)
    # Keys are chosen and stored first, so that no text but those of the sample is moved.
    chosen = stored(places.dropDuplicates(["doc_id"]).select("doc_id", F.col("lang").alias("_lang"), "_place"), "language-sample")
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
    sample = texts.select(F.col("_lang").alias("lang"), "_place", text_profile(F.lower("text")).alias("profile")).collect()
    if not sample:
        return None
    sample.sort(key=lambda row: (row.lang, row._place, row.profile))
    return LanguageModel.fit(np.array([np.frombuffer(row.profile, np.float32) for row in sample]), np.array([row.lang for row in sample], object))


def language_of(model: LanguageModel | None):
    """A column function from lower-cased text to its language and score."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            if model is not None:
                found = [model.predict(trigram_profiles(data, bounds)) for data, bounds in text_slices(batch)]
                names = [name for part, _ in found for name in part]
                scores = np.concatenate([np.zeros(0), *(part for _, part in found)])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, from the text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text where no labelled document exists to learn from.
    """
    found = docs.withColumn("_found", language_of(fit_language_model(docs))(F.lower("text")))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("_found.lang")).otherwise(UNDETERMINED),
            "lang_score": F.when(has_letter, F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    found = identify_languages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
