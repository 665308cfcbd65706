"""Quality grades of texts by ordinal regression on hashed text features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.shingles import mix, word_hashes
from grantlake.llm.staging import short_batches

#: Hash buckets for runs of three characters by kind, and for words.
SHAPES = 2048
WORDS = 1024
#: Steps for the share of repeated word triples, by which texts are binned.
REPEATS = (0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8)
FEATURES = SHAPES + WORDS + len(REPEATS) + 1


def _kinds() -> np.ndarray:
    """Kinds of bytes: small letter, capital, digit, blank, line end, or the mark itself."""
    kinds = np.zeros(256, dtype=np.int64)
    marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    kinds[marks] = np.arange(len(marks)) + 5
    kinds[0x41:0x5B], kinds[0x30:0x3A] = 1, 2
    kinds[:0x21] = 3
    kinds[0x0A] = 4
    return kinds


_KIND = _kinds()
_BUCKET = np.random.default_rng(3).integers(0, SHAPES, 64**3)


def text_features(text: str | None) -> np.ndarray:
    """Square roots of hashed shares of character shapes and words, and the repetition bin."""
    out = np.zeros(FEATURES, dtype=np.float32)
    kind = _KIND[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    if len(kind) > 2:
        shapes = np.bincount(_BUCKET[(kind[:-2] * 64 + kind[1:-1]) * 64 + kind[2:]], minlength=SHAPES)
        out[:SHAPES] = np.sqrt(shapes / (len(kind) - 2))
    words = word_hashes(text)
    if len(words):
        out[SHAPES : SHAPES + WORDS] = 0.5 * np.sqrt(np.bincount((words % np.uint64(WORDS)).astype(int), minlength=WORDS) / len(words))
    repeated = 0.0
    if len(words) > 3:
        triples = mix(words[:-2] + np.uint64(3) * words[1:-1] + np.uint64(9) * words[2:])
        repeated = 1 - len(np.unique(triples)) / len(triples)
    out[SHAPES + WORDS + np.searchsorted(REPEATS, repeated, side="right")] = 0.5
    return out


@dataclass(frozen=True)
class GradeModel:
    """Cumulative-link model: P(grade >= grades[k + 1]) = logistic(weights . x - cuts[k])."""

    grades: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """For each row, the probability of reaching every grade above the lowest."""
        return 1 / (1 + np.exp(np.clip(self.cuts - (x @ self.weights)[:, None], -30, 30)))


def fit_grades(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 250) -> GradeModel:
    """Fit shared weights and ordered thresholds by gradient steps on the likelihood.

    Thresholds are a first one and positive gaps, which keeps them in order.
    """
    grades = np.unique(y)
    k = len(grades) - 1
    if k < 1:
        return GradeModel(grades, np.zeros(x.shape[1]), np.zeros(0))
    rank = np.searchsorted(grades, y)
    params = np.zeros(x.shape[1] + k)
    first, second = np.zeros_like(params), np.zeros_like(params)
    logistic = lambda z: 1 / (1 + np.exp(np.clip(-z, -30, 30)))
    rows = np.arange(len(y))
    for step in range(1, steps + 1):
        w, raw = params[: x.shape[1]].astype(x.dtype), params[x.shape[1] :]
        cuts = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
        # Below cut j with probability logistic(cut_j - score); a grade lies between two cuts.
        below = np.concatenate([np.zeros((len(y), 1)), logistic(cuts - (x @ w)[:, None]), np.ones((len(y), 1))], axis=1)
        slope = below * (1 - below)
        chance = np.maximum(below[rows, rank + 1] - below[rows, rank], 1e-9)
        up, down = slope[rows, rank + 1] / chance, slope[rows, rank] / chance
        grad_w = ((up - down).astype(x.dtype) @ x) / len(y) + penalty * w
        grad_cut = np.zeros(k + 2)
        np.add.at(grad_cut, rank + 1, -up)
        np.add.at(grad_cut, rank, down)
        later = np.cumsum(grad_cut[1:-1][::-1])[::-1] / len(y)
        grad = np.concatenate([grad_w, later[:1], later[1:] * np.exp(raw[1:])])
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        params = params - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    w, raw = params[: x.shape[1]], params[x.shape[1] :]
    return GradeModel(grades, w, np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])])))


def _featurize(batches):
    for batch in short_batches(batches):
        rows = [text_features(t.as_py()).astype("<f2").tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("grade")], ["x", "grade"])


def train_grades(
    docs: DataFrame, ratings: DataFrame, grade_col: str, id_col: str = "doc_id", text_col: str = "text", most_rows: int = 8000
) -> GradeModel:
    """Fit a model on at most ``most_rows`` rated documents, chosen by a hash of their id.

    Ratings may be any ordered integers. Null ratings and ids are left out; a
    document rated more than once counts with each rating. Where ids repeat in
    ``docs`` too, at most twice ``most_rows`` rated texts are used.
    """
    chosen = (
        ratings.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("rated_id"), F.col(grade_col).cast("int").alias("grade"))
        .orderBy(F.xxhash64("rated_id"), "rated_id", "grade")
        .limit(most_rows)
    )
    # The broadcast side has at most most_rows ids and grades.
    rated = docs.select(F.col(id_col).alias("rated_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "rated_id")
    rows = rated.select("text", "grade").mapInArrow(_featurize, "x binary, grade int").limit(2 * most_rows).collect()
    if not rows:
        return GradeModel(np.zeros(0), np.zeros(FEATURES), np.zeros(0))
    x = np.frombuffer(b"".join(r["x"] for r in rows), dtype="<f2").reshape(len(rows), -1).astype(np.float32)
    return fit_grades(x, np.array([r["grade"] for r in rows]))


def grade_documents(docs: DataFrame, model: GradeModel, at_least: int | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` and ``accepted``.

    ``tail_probability`` is the chance of a grade of ``at_least`` (the highest
    one unless given) or better; a document is accepted from 0.5 on. A null
    text is graded as an empty one. A model that saw fewer than two grades
    accepts everything, with null figures. Existing columns of those names are
    replaced.
    """
    names = ["expected_grade", "tail_probability", "accepted"]
    kept = [c for c in docs.columns if c not in names]
    if len(model.grades) < 2:
        return docs.select(*kept, F.lit(None).cast("double").alias(names[0]), F.lit(None).cast("double").alias(names[1]), F.lit(True).alias(names[2]))
    place = len(model.grades) - 2 if at_least is None else int(np.searchsorted(model.grades[1:], at_least))
    steps = np.diff(model.grades)

    def score(batches):
        # The features of a text take some 40 kB while they are scored.
        for batch in short_batches(batches):
            x = np.stack([text_features(t.as_py()) for t in batch.column(text_col)])
            tails = model.tails(x)
            tail = tails[:, min(place, tails.shape[1] - 1)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(model.grades[0] + tails @ steps, pa.float64()), pa.array(tail, pa.float64()), pa.array(tail >= 0.5)],
                [*kept, *names],
            )

    schema = docs.select(*kept).schema.add("expected_grade", "double").add("tail_probability", "double").add("accepted", "boolean")
    return docs.select(*kept).mapInArrow(score, schema)
