"""Client record linkage: connected components of client ids.

Two ids are linked when they are equal after removing white space and
leading zeros, or when both delivered a record with the same non-NULL
HTT_TVA and MetaData. Groups are the connected components.

Each shared key contributes a star (every member linked to the key's least
id), never all pairs. Components are then found with the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds.
Every round is checkpointed to the shared folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import normalized_id
from ledgerline.workspace import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (lo, hi) pairs with lo < hi."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
        .distinct()
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    """Rows (u, v): every edge as seen from each of its ends."""
    seen = lambda u, v: F.struct(F.col(u).alias("u"), F.col(v).alias("v"))
    return edges.select(F.inline(F.array(seen("lo", "hi"), seen("hi", "lo"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the least of u's closed neighbourhood."""
    both = _both_directions(edges)
    # Stored, so that the join can deal the neighbours of one node to several tasks.
    least = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m")).checkpoint()
    out = both.where(F.col("v") > F.col("u")).join(least, "u")
    return _canonical(out.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    out = edges.join(least, "hi")
    ends = F.explode(F.array("lo", "hi")).alias("a")
    return _canonical(out.select(ends, F.col("m").alias("b")))


def _settled(edges: DataFrame) -> bool:
    """Whether each component is a star: every node but its least one has one edge, which leads there."""
    ends = edges.select(F.inline(F.array(*(F.struct(F.col(c).alias("node"), F.lit(c == "hi").cast("int").alias("up")) for c in ("lo", "hi")))))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return per_node.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def star_edges(members: DataFrame, key_cols: list[str], node: str = "node") -> DataFrame:
    """Edges linking each member of a key group to the group's least member."""
    pairs = members.select(*key_cols, node).distinct().checkpoint()
    # Stored, so that the join can deal one large group to several tasks.
    least = pairs.groupBy(*key_cols).agg(F.min(node).alias("_root"), F.count(F.lit(1)).alias("_many")).where("_many > 1").checkpoint()
    return pairs.join(least, key_cols).select(F.col(node).alias("a"), F.col("_root").alias("b"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (column ``node``) with the least node of its component.

    ``edges`` has columns ``a`` and ``b``. Returns (node, component).
    """
    checkpoint_root(nodes.sparkSession)
    current = _canonical(edges).checkpoint()
    while not _settled(current):
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.select("node").join(roots, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def record_digest(*cols: str) -> F.Column:
    """SHA-256 of the JSON encoding of the given text columns (default HTT_TVA, MetaData).

    Grouping by the 32-byte digest instead of the texts (metadata can run to
    kilobytes) keeps shuffles small; the JSON encoding keeps the pair
    unambiguous and NULL distinct from ''.
    """
    names = cols or ("HTT_TVA", "MetaData")
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"}), 256)


def client_record_linkage(records: DataFrame) -> DataFrame:
    """(Id_Client, group_id, group_size) for every distinct client id text."""
    checkpoint_root(records.sparkSession)
    ids = records.select(F.col("Id_Client").alias("node")).distinct()
    by_id = star_edges(
        records.select(normalized_id("Id_Client").alias("_k"), F.col("Id_Client").alias("node")),
        ["_k"],
    )
    by_record = star_edges(
        records.where(F.col("HTT_TVA").isNotNull() & F.col("MetaData").isNotNull()).select(
            record_digest().alias("_r"), F.col("Id_Client").alias("node")
        ),
        ["_r"],
    )
    labels = connected_components(ids, by_id.unionByName(by_record))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("Id_Client"), F.col("component").alias("group_id"), "group_size"
    )
