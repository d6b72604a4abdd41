"""Documents linked by the Jaccard similarity of their word shingles.

A size-aware join. Small sets are joined by enumeration: two sets of given
sizes are similar exactly if they share a subset of the size their overlap
must have, so each set emits its subsets of those sizes and equal subsets are
links, without a comparison. Large sets are joined through inverted lists of
their rarest shingles and then compared. The boundary is the size at which
enumeration starts to cost more rows than the lists.

Only components are wanted, so no group is expanded into all its pairs: equal
sets are merged first, the sets of a list are compared with one of its
members, and after that only sets of different components are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.operators.linkage import connected_components
from ledgerline.workspace import checkpoint_root

#: Least shingles of a set that the first filter looks at.
_SAMPLE = 48
#: Bits of the parity map that bounds how many shingles two sets can share.
_PARITY = 256


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin."""
    words = w.split_words(texts, w.NOT_SPACE)
    return w.distinct_per_row(*w.shingle_hashes(w.word_hashes(words), words.first, k))


def _per_text(values: np.ndarray, begins: np.ndarray, add: np.ufunc) -> np.ndarray:
    """``add`` over each text's values, 0 for none."""
    out = np.zeros(len(begins) - 1, values.dtype)
    some = np.diff(begins) > 0
    if some.any():
        out[some] = add.reduceat(values, begins[:-1][some])
    return out


def _summaries(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, n, key_a, key_b, sample): a set's size, 128-bit hash and least shingles."""

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                hashes, begins = shingle_sets(piece.column("text"), k)
                sizes = np.diff(begins)
                taken = np.minimum(sizes, _SAMPLE)
                ends = np.concatenate([[0], np.cumsum(taken)])
                at = np.repeat(begins[:-1] - ends[:-1], taken) + np.arange(ends[-1])
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": piece.column("id"),
                        "n": pa.array(sizes, pa.int64()),
                        "key_a": pa.array(_per_text(w.mix(hashes), begins, np.add).view(np.int64)),
                        "key_b": pa.array(_per_text(w.mix(~hashes), begins, np.bitwise_xor).view(np.int64)),
                        "sample": w.list_array(hashes[at].view(np.int64), ends),
                    }
                )

    return summarise


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that sets of these sizes must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def _partners(n: int, percent: int) -> range:
    """Sizes that a set similar to one of size n can have."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def _boundary(sizes: dict[int, int], percent: int) -> int:
    """The size from which sets go to the inverted lists, at the least number of rows in all."""

    def cost(x: int) -> int:
        subsets = sum(
            many * math.comb(n, least_overlap(n, b, percent)) for n, many in sizes.items() if n < x for b in _partners(n, percent)
        )
        return subsets + sum(4 * n * many for n, many in sizes.items() if n >= percent * x // 100)

    return min(range(1, _SAMPLE * percent // 100), key=cost)


def _subsets(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (set, n, low, high, a, b): subsets, hashed, that a similar set of the other size must share."""

    def enumerate_subsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, sample in zip(batch.column("set").to_pylist(), batch.column("sample"), strict=True):
                hashes = sample.values.to_numpy().view(np.uint64)
                n = len(hashes)
                a, b = w.mix(hashes).tolist(), w.mix(~hashes).tolist()
                for other in _partners(n, percent):
                    out = n - least_overlap(n, other, percent)
                    for gone in combinations(range(n), out) if out >= 0 else ():
                        sums = [(sum(x) - sum(x[i] for i in gone)) % 2**64 - 2**63 for x in (a, b)]
                        rows.append((own, n, min(n, other), max(n, other), *sums))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = [batch.column("set").type, *[pa.int32()] * 3, *[pa.int64()] * 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["set", "n", "low", "high", "a", "b"]
            )

    return enumerate_subsets


def _sure_overlap(share: float, most_missed: float = 1e-15) -> int:
    """Shingles that the samples of two similar sets share, but for a probability of ``most_missed``.

    Hash order is random to the content, so of the least shingles in either of
    two sets, a share of at least their similarity is in both.
    """
    missed = 0.0
    for c in range(_SAMPLE + 1):
        missed += math.comb(_SAMPLE, c) * share**c * (1 - share) ** (_SAMPLE - c)
        if missed > most_missed:
            return c
    return _SAMPLE


def _rare_shingles(tokens: DataFrame) -> DataFrame:
    """Of rows (set, n, m, need, token), the prefix of each set that a similar set must meet.

    ``m`` tokens of a set are given, and a similar set shares ``need`` of them
    at least. In order of rarity, one of those is among the first
    m - need + 1. Tokens of one set alone come first and lead nowhere, so sets
    that have too many of them drop out. ``rank`` counts from 1 within the set.
    """
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    own = Window.partitionBy("set")
    return (
        tokens.join(shared, "token")
        .withColumn("known", F.count(F.lit(1)).over(own))
        .where("known >= need")
        .withColumn("rank", F.col("m") - F.col("known") + F.row_number().over(own.orderBy("df", "token")))
        .where("rank <= m - need + 1")
        .select("set", "n", "token", "rank")
    )


def id_filter(ids: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of fixed size that has the hash of every id."""
    return bitmap(ids.select(F.pmod(F.xxhash64("set"), F.lit(bits)).alias("bit")), bits)


def bitmap(places: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of fixed size that is on at every ``bit`` of the table."""
    rows = (
        places.select(F.expr("0").alias("z"), "bit")
        .groupBy(F.floor(F.col("bit") / 32).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("on"))
        .toArrow()
    )
    out = np.zeros(bits // 32, np.uint32)
    out[rows["word"].to_numpy()] = rows["on"].to_numpy().astype(np.uint32)
    return out


def _whole_sets(k: int, wanted) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (set, shingles, parity) of the documents whose id the bitmap has.

    Each shingle flips one bit of the parity map, so two sets differ in at
    least as many shingles as their maps do in bits.
    """

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            on = (wanted.value[bit // 32] >> (bit % 32).astype(np.uint32)) & np.uint32(1)
            for piece in w.pieces(batch.filter(pa.array(on.astype(bool))), "text"):
                hashes, begins = shingle_sets(piece.column("text"), k)
                bit = np.repeat(np.arange(piece.num_rows) * _PARITY, np.diff(begins)) + (hashes % np.uint64(_PARITY)).astype(np.int64)
                odd = np.bincount(bit, minlength=piece.num_rows * _PARITY) & 1
                parity = np.packbits(odd.astype(np.uint8)).view(np.int64)
                lists = [(hashes.view(np.int64), begins), (parity, np.arange(piece.num_rows + 1) * (_PARITY // 64))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), *(w.list_array(*x) for x in lists)], names=["set", "shingles", "parity"]
                )

    return whole


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    of = lambda side: sets.select(F.col("set").alias(side), F.col("shingles").alias(f"set_{side}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(of("a"), "a").join(of("b"), "b").where(100 * shared >= percent * either).select("a", "b")


def _links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the same sets as all similar pairs of the inverted lists would."""
    nearly = F.least("n", "other_n") * 100 >= percent * F.greatest("n", "other_n")
    ordered = [F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")]

    # Each set with one member of each of its lists, another one in every list.
    leader = F.min(F.struct(F.xxhash64("set", "token").alias("h"), F.col("set").alias("other"), F.col("n").alias("other_n")))
    leaders = lists.groupBy("token").agg(leader.alias("leader")).select("token", "leader.other", "leader.other_n")
    tried = lists.join(leaders, "token").where(nearly & (F.col("set") != F.col("other"))).select(*ordered).distinct().checkpoint()
    near = _similar(tried, sets, percent).checkpoint()

    # What is still apart: members outside a list's largest component, with all of the list that is not in theirs.
    labels = connected_components(lists.select(F.col("set").alias("node")).distinct(), near)
    labelled = lists.join(labels.withColumnRenamed("node", "set"), "set")
    largest = (
        labelled.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
        .where("components > 1")
        .drop("components")
    )
    mixed = labelled.join(largest, "token").join(sets.select("set", "parity"), "set").checkpoint()
    outside = mixed.where("component != largest")
    others = mixed.select("token", *(F.col(c).alias(f"other_{c}") for c in ("n", "rank", "component", "parity")), F.col("set").alias("other"))
    share = F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))
    bits = lambda i: F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i]))
    possible = (
        (F.col("component") != F.col("other_component"))
        # At the first shingle two sets share, all before it are in one of them only.
        & (F.col("n") - F.col("rank") + 1 >= share)
        & (F.col("other_n") - F.col("other_rank") + 1 >= share)
        & (sum(bits(i) for i in range(_PARITY // 64)) <= F.col("n") + F.col("other_n") - 2 * share)
    )
    rest = outside.join(others, "token").where(possible & nearly).select(*ordered).distinct().join(tried, ["a", "b"], "left_anti")
    return near.unionByName(_similar(rest, sets, percent))


def jaccard_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int = 5,
    percent: int = 80,
    filter_bits: int = 1 << 26,
) -> DataFrame:
    """For each document: (id, n_shingles, component_id).

    Texts are lower-cased (A-Z) and cut at white space. A document's set is its
    distinct runs of ``k`` words, or all its words if they are fewer. Two
    documents are linked if their sets share ``percent`` per cent of their
    union; ``component_id`` is the smallest id that can be reached by links.

    The first filter of large sets compares samples, and would miss a similar
    pair with a probability of 1e-15; everything after it is exact.
    ``filter_bits`` sizes a bitmap that spares the whole sets of unlinked
    documents a shuffle; a full bitmap spares fewer, and changes no result.

    Null texts and texts without words have no set and are linked with
    nothing. Rows that repeat an id are one document with the links of each of
    its texts. A row without an id links nothing and has its own null
    component. Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keys = ["n", "key_a", "key_b"]
    summaries = texts.mapInArrow(_summaries(k), f"id {id_type}, n long, key_a long, key_b long, sample array<long>")
    sets = (
        summaries.where("n > 0 and id is not null")
        .groupBy(*keys)
        .agg(F.min("id").alias("set"), F.first("sample").alias("sample"))
        .checkpoint()
    )

    sizes = {r["n"]: r["count"] for r in sets.where(F.col("n") <= _SAMPLE).groupBy("n").count().collect()}
    boundary = _boundary(sizes, percent)
    subsets = (
        sets.where(F.col("n") < boundary)
        .select("set", "sample")
        .mapInArrow(_subsets(percent), f"set {id_type}, n int, low int, high int, a long, b long")
    )
    same = ["low", "high", "a", "b"]
    # Sets of the one size are linked to the first of the other, never among themselves.
    of_size = lambda size: F.min(F.when(F.col("n") == F.col(size), F.col("set")))
    first = subsets.groupBy(*same).agg(of_size("low").alias("first_low"), of_size("high").alias("first_high"))
    other = F.when(F.col("n") == F.col("low"), F.col("first_high")).otherwise(F.col("first_low"))
    small = (
        subsets.join(first.where("first_low is not null and first_high is not null"), same)
        .select(F.col("set").alias("a"), other.alias("b"))
        .where("a != b")
        .distinct()
    )

    need = F.ceil(F.col("n") * percent / 100)
    exact = F.col("n") * 100 <= _SAMPLE * percent
    samples = sets.where(F.col("n") >= percent * boundary // 100).select(
        "set",
        "n",
        F.size("sample").alias("m"),
        F.when(exact, need).otherwise(_sure_overlap(percent / 100)).alias("need"),
        F.explode("sample").alias("token"),
    )
    likely = _rare_shingles(samples).select("set", "n").distinct().checkpoint()
    wanted = spark.sparkContext.broadcast(id_filter(likely, filter_bits))
    bit = F.pmod(F.xxhash64("id"), F.lit(filter_bits)).alias("bit")
    whole = (
        texts.select("id", "text", bit)
        .mapInArrow(_whole_sets(k, wanted), f"set {id_type}, shingles array<long>, parity array<long>")
        .join(likely, "set")
        .where(F.size("shingles") == F.col("n"))
        .checkpoint()
    )
    tokens = whole.select("set", "n", F.col("n").alias("m"), need.alias("need"), F.explode("shingles").alias("token"))
    lists = _rare_shingles(tokens).checkpoint()

    members = summaries.select("id", *keys).join(sets.select("set", *keys), keys, "left").checkpoint()
    repeated = members.groupBy("id").agg(F.min("set").alias("b"), F.max("set").alias("top")).where("b < top")
    one_id = members.join(repeated, "id").select(F.col("set").alias("a"), "b")
    links = small.unionByName(_links(lists, whole, percent)).unionByName(one_id)
    linked = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), links)
    return members.join(linked.withColumnRenamed("node", "set"), "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "set", "id").alias("component_id")
    )
