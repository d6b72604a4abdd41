"""Language identification: the language family first, then the language within it.

Both steps are decided by one-versus-one linear support vector machines over
hashed letter trigrams, so that close languages are told apart by machines
that have seen nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as w

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "Romance": ("ca", "co", "es", "fr", "gl", "it", "oc", "pt", "rm", "ro", "sc"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Uralic": ("et", "fi", "hu", "se"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sa", "sd", "si", "ur"),
    "Celtic": ("br", "cy", "ga", "gd", "gv", "kw"),
    "Baltic": ("lt", "lv"),
}
UNKNOWN = "und"
_DIMENSIONS = 1024
_LETTER = ((w._BYTES >= 0x61) & (w._BYTES <= 0x7A)) | (w._BYTES >= 0x80)
_PLAIN = np.where(_LETTER, w._BYTES, 0x20).astype(np.uint8)


class Machine(NamedTuple):
    """A linear machine: positive for ``one``, negative for ``other``."""

    one: str
    other: str
    weights: np.ndarray
    bias: float


class LanguageModel(NamedTuple):
    family: dict[str, str]  # of each language
    machines: list[Machine]  # between families, and between languages of one family


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """Per text, the square roots of the shares of its hashed letter trigrams."""
    data, offsets = w.text_bytes(texts)
    rows = len(texts)
    data = _PLAIN[w.LOWER[data]]
    if len(data) < 3:
        return np.zeros((rows, _DIMENSIONS), np.float32)
    code = data.astype(np.uint32)
    code = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)
    code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(22)
    used = data[1:-1] != 0x20
    for edge in (1, 2):  # trigrams that reach into the next text
        at = offsets[1:-1] - edge
        used[at[(at >= 0) & (at < len(used))]] = False
    row = np.repeat(np.arange(rows) * _DIMENSIONS, np.diff(offsets))[:-2]
    counts = np.bincount((row + code)[used], minlength=rows * _DIMENSIONS).reshape(rows, _DIMENSIONS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in w.pieces(batch, "text"):
            x = trigram_shares(piece.column("text"))
            values = w.list_array(x.reshape(-1).astype(np.float64), np.arange(len(x) + 1) * _DIMENSIONS)
            yield pa.RecordBatch.from_arrays([piece.column("lang"), values], names=["lang", "x"])


def fit(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    families: dict[str, tuple[str, ...]] = FAMILIES,
    per_language: int = 1500,
    iterations: int = 20,
) -> LanguageModel:
    """Learn from labelled documents, about ``per_language`` of each language, taken by a hash of the text.

    Rows with a null language or text are passed over.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    own = {lang: name for name, langs in families.items() for lang in langs}
    family = {lang: own.get(lang, lang) for lang in sorted(counts)}
    if not counts:
        return LanguageModel({}, [])
    share = F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    sample = rows.where(drawn).mapInArrow(_features, "lang string, x array<double>")
    sample = sample.select("lang", array_to_vector("x").alias("features")).persist()

    machines = []
    names = sorted(set(family.values()))
    pairs = [(a, b, family) for a, b in combinations(names, 2)]
    for name in names:
        inside = [lang for lang in family if family[lang] == name]
        pairs += [(a, b, {lang: lang for lang in inside}) for a, b in combinations(inside, 2)]
    for one, other, group in pairs:
        label = {lang: float(g == one) for lang, g in group.items() if g in (one, other)}
        labelled = sample.where(F.col("lang").isin(*label)).withColumn(
            "label", F.create_map(*(F.lit(v) for item in label.items() for v in item))[F.col("lang")]
        )
        fitted = LinearSVC(maxIter=iterations, regParam=1e-4, standardization=False).fit(labelled)
        machines.append(Machine(one, other, fitted.coefficients.toArray(), fitted.intercept))
    sample.unpersist()
    return LanguageModel(family, machines)


def _choose(names: list[str], margins: dict[tuple[str, str], np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the name that wins most of its duels, and the confidence of its closest one."""
    wins = np.zeros((rows, len(names)))
    sure = np.ones((rows, len(names)))
    for (one, other), margin in margins.items():
        chance = 1 / (1 + np.exp(-3 * np.clip(margin, -50, 50)))
        for name, p in ((one, chance), (other, 1 - chance)):
            i = names.index(name)
            wins[:, i] += (p > 0.5) + 1e-3 * p
            sure[:, i] = np.minimum(sure[:, i], p)
    best = wins.argmax(axis=1)
    return best, sure[np.arange(rows), best]


def _has_letter(texts: pa.Array) -> np.ndarray:
    plain = pc.match_substring_regex(texts.fill_null(""), "[A-Za-z]").to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~plain):
        plain[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
    return plain


def _predict(shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        families = sorted(set(model.family.values()))
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                x = trigram_shares(piece.column("text"))
                margin = {(m.one, m.other): x @ m.weights + m.bias for m in model.machines}
                between = lambda names, margin=margin: {k: v for k, v in margin.items() if k[0] in names and k[1] in names}
                lang = np.full(len(x), UNKNOWN, object)
                score = np.zeros(len(x))
                known = _has_letter(piece.column("text")) & bool(families)
                chosen, sure = _choose(families, between(families), len(x)) if families else (None, None)
                for i, name in enumerate(families):
                    inside = [k for k, v in model.family.items() if v == name]
                    best, surer = _choose(inside, between(inside) if len(inside) > 1 else {}, len(x))
                    own = known & (chosen == i)
                    lang[own] = np.array(inside, object)[best[own]]
                    score[own] = (sure * surer)[own]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(lang, pa.string()), pa.array(score)], names=["id", "lang_pred", "score"]
                )

    return predict


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: (id, lang_pred, score from 0 to 1), from its whole text alone.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text if the model has no language. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers for each pair of close languages
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_predict(shared), f"id {id_type}, lang_pred string, score double")
        .withColumnRenamed("id", id_col)
    )


def remainder(id_col: str, parts: int) -> Column:
    """Fixed split of documents: the CRC-32 of the id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(parts))
