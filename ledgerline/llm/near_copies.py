"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function puts all shingles in a random order. A document's sketch is
its first values in that order; of the first values of two documents taken
together, about the share that equals their similarity is in both. So sketches
tell which documents may be similar, and the whole sets decide.

1. Equal sets are merged.
2. Sketch values are inverted into lists of the sets that have them. Two
   similar sets share many values, one of which is among the rarest of each.
3. The members of a list are paired with one of them; what stays apart after
   that is paired with the other groups of its list. Pairs within a group are
   never formed, as only groups are wanted.
4. The sketch of each pair's union estimates its similarity. Maps of all
   shingles, far smaller than these, then rule out nearly all pairs that differ
   too much, and the pairs left are compared by all their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as w
from ledgerline.llm.jaccard_join import bitmap, id_filter, shingle_sets
from ledgerline.operators.linkage import connected_components
from ledgerline.workspace import checkpoint_root

_FIRST_BIT = np.uint64(1 << 63)
#: Bits that a set's shingles flip, one each.
_FLIPS = 256
#: As many for the sets of likely pairs, which few bits cannot tell apart if they are large.
_MANY_FLIPS = 4096
#: Up to so many pairs, 16 bytes each, are sent to all tasks.
_MOST_SENT_PAIRS = 500_000


def _ordered(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's distinct shingles as signed hashes in ascending order, where they begin, and a 128-bit key of them."""
    hashes, begins = shingle_sets(texts, k)
    sums = np.zeros((2, len(hashes) + 1), np.uint64)
    np.cumsum(w.mix(hashes), out=sums[0, 1:])
    np.cumsum(w.mix(~hashes), out=sums[1, 1:])
    keys = np.ascontiguousarray(np.diff(sums[:, begins]).T)
    places = pa.array(np.arange(len(keys) + 1) * 16, pa.int32())
    binary = pa.Array.from_buffers(pa.binary(), len(keys), [None, places.buffers()[1], pa.py_buffer(keys)])
    return (hashes ^ _FIRST_BIT).view(np.int64), begins, binary


def _flipped(hashes: np.ndarray, begins: np.ndarray, bits: int) -> pa.ListArray:
    """For each set so many bits, each shingle having flipped one of them.

    Two sets differ in at least as many shingles as in bits.
    """
    sets, packed = len(begins) - 1, [np.zeros(0, np.uint8)]
    for first in range(0, sets, 1024):  # bounds the memory for counts
        own = begins[first : first + 1025]
        bit = (hashes[own[0] : own[-1]] % bits) + np.repeat(np.arange(len(own) - 1) * bits, np.diff(own))
        packed.append(np.packbits((np.bincount(bit, minlength=(len(own) - 1) * bits) & 1).astype(np.uint8)))
    return w.list_array(np.concatenate(packed).view(np.int64), np.arange(sets + 1) * (bits // 64))


def _is_on(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((bits[at // 32] >> (at % 32).astype(np.uint32)) & np.uint32(1)).astype(bool)


def _sketches(k: int, size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, n, key, sketch, flips) of all texts."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in w.pieces(batch, "text"):
                hashes, begins, keys = _ordered(piece.column("text"), k)
                taken = np.minimum(np.diff(begins), size)
                ends = np.concatenate([[0], np.cumsum(taken)])
                at = np.repeat(begins[:-1] - ends[:-1], taken) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(np.diff(begins)), keys, w.list_array(hashes[at], ends), _flipped(hashes, begins, _FLIPS)],
                    names=["id", "n", "key", "sketch", "flips"],
                )

    return sketch


def _sets_again(k: int, wanted, bits: int | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (key, set) of the texts whose bit is on in the bitmap: all shingles, or so many ``bits`` that they flip."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            on = _is_on(wanted.value, batch.column("bit").to_numpy())
            for piece in w.pieces(batch.filter(pa.array(on)), "text"):
                hashes, begins, keys = _ordered(piece.column("text"), k)
                found = _flipped(hashes, begins, bits) if bits else w.list_array(hashes, begins)
                yield pa.RecordBatch.from_arrays([keys, found], names=["key", "set"])

    return read


def _with_sets(pairs: DataFrame, texts: DataFrame, k: int, filter_bits: int, bits: int | None = None) -> DataFrame:
    """Add the two sets of each pair, as ``_sets_again`` reads them, as ``set_a`` and ``set_b``."""
    ids = pairs.select(F.explode(F.array("first_a", "first_b")).alias("set")).distinct()
    wanted = texts.sparkSession.sparkContext.broadcast(id_filter(ids, filter_bits))
    bit = F.pmod(F.xxhash64("id"), F.lit(filter_bits)).alias("bit")
    sets = texts.select("text", bit).mapInArrow(_sets_again(k, wanted, bits), "key binary, set array<long>")
    of = lambda name: sets.select(F.col("key").alias(f"key_{name}"), F.col("set").alias(f"set_{name}"))
    return pairs.join(of("a"), "key_a").join(of("b"), "key_b")


def sure_hits(draws: int, share: float, most_missed: float = 1e-15) -> int:
    """Hits that so many draws have at least, but for a probability of ``most_missed``."""
    chances = [comb(draws, hits) * share**hits * (1 - share) ** (draws - hits) for hits in range(draws + 1)]
    return int(np.searchsorted(np.cumsum(chances), most_missed, side="right"))


def sketch_values(sets: DataFrame, wanted: DataFrame, filter_bits: int) -> DataFrame:
    """Rows (set, n, value) of the sketch values that may be among the wanted ones: all that are, and few others."""
    on = sets.sparkSession.sparkContext.broadcast(bitmap(wanted.select(F.pmod("value", F.lit(filter_bits)).alias("bit")), filter_bits))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = batch.column("sketch")
            values = sketch.flatten().to_numpy()
            kept = _is_on(on.value, values % filter_bits)
            owner = np.repeat(np.arange(batch.num_rows), sketch.value_lengths().to_numpy())[kept]
            own = [pa.array(batch.column(c).to_numpy()[owner]) for c in ("set", "n")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(values[kept])], names=["set", "n", "value"])

    return sets.select("set", "n", "sketch").mapInArrow(keep, "set long, n long, value long")


def inverted_lists(sets: DataFrame, size: int, percent: int, filter_bits: int = 1 << 26) -> DataFrame:
    """Rows (value, set, n): under each sketch value, the sets that have it among their rarest.

    A similar set shares ``need`` of a set's sketch values. All but need - 1 of
    them, from the rarest on, are therefore enough to meet it. Values that only
    one set has lead nowhere; they count as the rarest and are left out.
    """
    # A small set's partners are small enough to have whole sketches, so what they share is known exactly.
    need = F.when(F.col("n") * 100 <= size * percent, F.ceil(F.col("n") * percent / 100)).otherwise(sure_hits(size, percent / 100))
    shared = sets.select(F.explode("sketch").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("many")).where("many > 1").checkpoint()
    ranked = (
        sketch_values(sets, shared, filter_bits)
        .join(shared, "value")
        .groupBy("set", "n", need.alias("need"))
        .agg(F.sort_array(F.collect_list(F.struct("many", "value"))).alias("known"))  # at most ``size`` values
        .where(F.size("known") >= F.col("need"))
    )
    return ranked.select(F.explode(F.slice("known", F.lit(1), F.size("known") - F.col("need").cast("int") + 1)["value"]).alias("value"), "set", "n")


def _pairs(left: DataFrame, right: DataFrame, percent: int, also: Column) -> DataFrame:
    """Distinct pairs (a, b) of sets in the same lists whose sizes allow them to be similar."""
    other = right.withColumnsRenamed({"set": "other"} | {c: f"other_{c}" for c in right.columns if c not in ("set", "value")})
    sizes = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent
    met = left.join(other, "value").where(sizes & (F.col("set") != F.col("other")) & also)
    return met.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()


def _few_flips(percent: int, n=("n", "other_n"), flips=("flips", "other_flips"), bits: int = _FLIPS) -> Column:
    """Whether the bits in which two sets' ``flips`` differ leave room for their similarity."""
    both = F.col(n[0]) + F.col(n[1])
    differ = sum(F.bit_count(F.col(flips[0])[i].bitwiseXOR(F.col(flips[1])[i])) for i in range(bits // 64))
    return differ <= both - 2 * F.ceil(both * percent / (100 + percent))


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, k: int, size: int, percent: int, filter_bits: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    side = lambda name: sets.select(F.col("set").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "first", "key", "sketch")))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, size)
    hits = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    whole = (F.col("n_a") <= size) & (F.col("n_b") <= size)
    shared = F.size(F.array_intersect("sketch_a", "sketch_b"))
    exact = shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent
    likely = F.when(whole, exact).otherwise(hits >= F.least(F.lit(sure_hits(size, percent / 100)), F.size(union)))
    pairs, others = pairs.checkpoint(), side("b")
    if pairs.count() <= _MOST_SENT_PAIRS:  # then only sets that are in pairs need a shuffle
        pairs = F.broadcast(pairs)
        others = others.join(F.broadcast(pairs.select("b")), "b", "left_semi")
    judged = pairs.join(side("a"), "a").join(others, "b").where(likely)
    judged = judged.select("a", "b", *(f"{c}_{x}" for c in ("first", "key", "n") for x in "ab"), whole.alias("sure")).checkpoint()

    possible = _few_flips(percent, ("n_a", "n_b"), ("set_a", "set_b"), _MANY_FLIPS)
    mapped = _with_sets(judged.where("not sure"), texts, k, filter_bits, _MANY_FLIPS).where(possible)
    close = mapped.select(*judged.columns).dropDuplicates(["a", "b"]).checkpoint()
    both = F.size(F.array_intersect("set_a", "set_b"))
    alike = both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent
    compared = _with_sets(close, texts, k, filter_bits).where(alike)
    return judged.where("sure").select("a", "b").unionByName(compared.select("a", "b")).checkpoint()


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int = 4,
    percent: int = 80,
    size: int = 48,
    filter_bits: int = 1 << 26,
) -> DataFrame:
    """For each document: (id, n_shingles, component_id, kept).

    Texts are lower-cased (A-Z) and cut at white space. A document's set is its
    distinct runs of ``k`` words, or all its words if they are fewer. Documents
    are linked if their sets share ``percent`` per cent of their union;
    ``component_id`` is the smallest id that links lead to, and the document
    that has it is kept. ``size`` is the number of values in a sketch.

    Links are confirmed on whole sets. A similar pair is overlooked with a
    probability of 1e-15. ``filter_bits`` sizes bitmaps that spare most values and
    sets without a partner a shuffle; it changes no result.

    Null texts and texts without words have no set, are linked with nothing and
    kept. Every row is judged by its own text, also if it repeats an id. A row
    without an id is kept only if no row that has one can be reached. An empty
    table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.mapInArrow(_sketches(k, size), f"id {id_type}, n long, key binary, sketch array<long>, flips array<long>").checkpoint()
    equal = rows.where("n > 0").groupBy("key", "n").agg(F.min("id").alias("first"), *(F.any_value(c).alias(c) for c in ("sketch", "flips")))
    sets = equal.withColumn("set", F.monotonically_increasing_id()).checkpoint()
    similar = lambda pairs: _similar(pairs, sets, texts, k, size, percent, filter_bits)

    lists = inverted_lists(sets, size, percent, filter_bits).checkpoint()
    # Another member in each list, so that a set which differs too much from one of its copies meets others.
    leader = F.min(F.struct(F.xxhash64("set", "value"), "set", "n")).alias("leader")
    leaders = lists.groupBy("value").agg(leader, F.count(F.lit(1)).alias("many")).where("many > 1")
    flips = sets.select("set", "flips")
    leaders = leaders.select("value", "leader.set", "leader.n").join(flips, "set").checkpoint()
    links = similar(_pairs(lists.join(flips, "set"), leaders, percent, _few_flips(percent)))

    nodes = lists.select(F.col("set").alias("node")).distinct()
    groups = connected_components(nodes, links).withColumnRenamed("node", "set").checkpoint()
    grouped = lists.join(groups, "set")
    largest = (
        grouped.groupBy("value", "component")
        .count()
        .groupBy("value")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
        .select("value", "largest")
        .checkpoint()
    )
    # A pair is formed in the first list that both sets are in, so each row has its set's lists before it.
    by_set = grouped.join(largest, "value").groupBy("set", "n", "component")
    by_set = by_set.agg(F.sort_array(F.collect_list(F.struct("value", "largest"))).alias("own"))  # at most ``size`` lists
    mixed = (
        by_set.join(flips, "set")
        .select("*", F.posexplode("own").alias("before", "x"))
        .select("set", "n", "component", "flips", "x.*", F.slice("own.value", F.lit(1), F.col("before")).alias("earlier"))
        .checkpoint()
    )
    apart = (F.col("component") != F.col("other_component")) & _few_flips(percent) & ~F.arrays_overlap("earlier", "other_earlier")
    rest = _pairs(mixed.where("component != largest").drop("largest"), mixed.drop("largest"), percent, apart)
    of = lambda name: groups.select(F.col("set").alias(name), F.col("component").alias(f"group_{name}"))
    bridges = similar(rest).join(of("a"), "a").join(of("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).checkpoint()

    joined = connected_components(bridges.select(F.explode(F.array("a", "b")).alias("node")).distinct(), bridges)
    reached = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("wider")), "component", "left")
    members = sets.select("key", "set", "first").join(reached.select("set", F.coalesce("wider", "component").alias("component")), "set", "left")
    members = members.withColumn("component", F.coalesce("component", "set")).checkpoint()
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    found = members.join(smallest, "component").select("key", "component_id", F.lit(True).alias("linked")).checkpoint()
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("id"))
    return (
        rows.select("id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key"))
        .join(found, "key", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
    )
