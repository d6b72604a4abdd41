"""Quality scores from a factorisation machine.

Features are hashed words, statistics of a text's structure and its metadata.
The machine adds to a linear score the interactions of all feature pairs, each
weighted by the product of two short factor vectors. Their sum takes linear
time: half of the squared sum minus the sum of squares, factor by factor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as w

_WORDS = 256
_BYTE_CLASSES = {
    "upper": (w._BYTES >= 0x41) & (w._BYTES <= 0x5A),
    "lower": (w._BYTES >= 0x61) & (w._BYTES <= 0x7A),
    "digit": (w._BYTES >= 0x30) & (w._BYTES <= 0x39),
    "other": w._BYTES >= 0x80,
    "space": ~w.NOT_SPACE,
    "line": w._BYTES == 0x0A,
    "stop": np.isin(w._BYTES, [ord(c) for c in ".,;:"]),
    "mark": np.isin(w._BYTES, [ord(c) for c in "!?"]),
    "sign": np.isin(w._BYTES, [ord(c) for c in "#$%&*+/<=>@\\^_`{|}~"]),
}
_STATISTICS = len(_BYTE_CLASSES) + 3
DIMENSIONS = _WORDS + _STATISTICS + 1


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # a row for each feature

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -50, 50)))


def features(texts: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Word shares by hash, structure statistics and the recorded length, all between 0 and 1."""
    rows = len(texts)
    raw, offsets = w.text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    out = np.zeros((rows, DIMENSIONS))
    words = w.split_words(texts, w.ALPHANUMERIC)
    count = np.diff(words.first)
    slot = words.rows * _WORDS + (w.word_hashes(words) >> np.uint64(56)).astype(np.int64)
    shares = np.bincount(slot, minlength=rows * _WORDS).reshape(rows, _WORDS) / np.maximum(count, 1)[:, None]
    out[:, :_WORDS] = np.sqrt(shares)
    for i, members in enumerate(_BYTE_CLASSES.values()):
        total = np.concatenate([[0], np.cumsum(members[raw])])
        out[:, _WORDS + i] = np.sqrt((total[offsets[1:]] - total[offsets[:-1]]) / size)
    out[:, _WORDS + len(_BYTE_CLASSES)] = np.minimum(size / np.maximum(count, 1) / 20, 1)
    out[:, _WORDS + len(_BYTE_CLASSES) + 1] = np.minimum(np.log1p(count) / 12, 1)
    out[:, _WORDS + len(_BYTE_CLASSES) + 2] = count == 0
    out[:, -1] = np.clip(np.log1p(np.maximum(n_chars.fill_null(0).to_numpy(zero_copy_only=False), 0)) / 16, 0, 1)
    return out


def _sample_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            x = features(piece.column("text"), piece.column("n_chars"))
            values = w.list_array(x.reshape(-1), np.arange(len(x) + 1) * DIMENSIONS)
            yield pa.RecordBatch.from_arrays([piece.column("label"), values], names=["label", "x"])


def _inputs(docs: DataFrame, id_col: str, text_col: str, length_col: str | None) -> DataFrame:
    length = F.col(length_col).cast("double") if length_col else F.lit(None).cast("double")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), length.alias("n_chars"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = "n_chars",
    label_col: str = "quality",
    most_labels: int = 20_000,
    factors: int = 4,
    iterations: int = 80,
) -> FactorisationMachine:
    """Learn from labelled documents: ``labels`` has (id, 0 or 1).

    About ``most_labels`` labels are used, taken by a hash of the id; null ones
    are passed over. Without both labels, every text gets the same score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where(
        "id is not null and label in (0, 1)"
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return FactorisationMachine(20.0 if 1.0 in counts else 0.0, np.zeros(DIMENSIONS), np.zeros((DIMENSIONS, factors)))
    share = min(1.0, most_labels / sum(counts.values()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    sample = (
        _inputs(docs, id_col, text_col, length_col)
        .join(F.broadcast(chosen), "id")  # at most about ``most_labels`` rows
        .select("label", "text", "n_chars")
        .mapInArrow(_sample_features, "label double, x array<double>")
        .select("label", array_to_vector("x").alias("features"))
        .persist()
    )
    machine = FMClassifier(factorSize=factors, maxIter=iterations, stepSize=0.1, regParam=1e-5, initStd=0.05, seed=1)
    model = machine.fit(sample)
    sample.unpersist()
    return FactorisationMachine(model.intercept, model.linear.toArray(), model.factors.toArray())


def _score(shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                found = shared.value.score(features(piece.column("text"), piece.column("n_chars")))
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(found)], names=["id", "score"])

    return score


def score(
    docs: DataFrame,
    machine: FactorisationMachine,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = "n_chars",
) -> DataFrame:
    """For each document: (id, score), the probability that its quality label is 1.

    Null and empty texts are scored by their lack of words. Repeated rows get
    equal scores. Columns other than the given ones are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # a few numbers for each of DIMENSIONS features
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return (
        _inputs(docs, id_col, text_col, length_col)
        .mapInArrow(_score(shared), f"id {id_type}, score double")
        .withColumnRenamed("id", id_col)
    )
