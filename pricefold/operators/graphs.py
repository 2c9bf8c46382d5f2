"""Connected components, used to group codes and spellings linked through
shared items.

Links are kept bipartite (a code or spelling node joined to the item node
that carries it), so a busy item adds one edge per member instead of every
pair of members. Components are found by alternating two rewrites of the edge
list: hang every node on its neighbour's smallest neighbour, then hang a node's
smaller neighbours on the smallest of them. Long chains at least halve each
time, and the list ends as one star around the smallest node of each component.
Every rewrite is stored in the shared folder and read back, so plans stay short,
a lost executor costs one rewrite, and the joins can split a busy node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.workspace import stored


def _parents(edges: DataFrame) -> DataFrame:
    """Each node's smallest smaller neighbour."""
    return stored(edges.groupBy(F.col("node").alias("of")).agg(F.min("near").alias("parent")), "parents")


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` of node ids -> ``(node, component)`` where the
    component is the smallest node id it is connected to.

    Edges with a null end are ignored; a node linked only to itself is its own
    component. Runs until nothing changes, whatever the length of the chains.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = stored(known.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near")).distinct(), "links")
    alone = links.where(F.col("node") == F.col("near")).select("node")
    stars = links.where(F.col("node") != F.col("near"))
    before, now = None, _fingerprint(stars)
    while now != before:
        hung = stars.join(_parents(stars), F.col("near") == F.col("of"), "left").select(
            "node", F.coalesce("parent", "near").alias("near")
        )
        stars = stored(hung.distinct(), "links")
        joined = stars.join(_parents(stars), F.col("node") == F.col("of"))
        pulled = joined.select(F.explode(F.array("node", "near")).alias("node"), F.col("parent").alias("near"))
        stars = stored(pulled.where(F.col("node") != F.col("near")).distinct(), "links")
        before, now = now, _fingerprint(stars)
    roots = stars.select(F.col("near").alias("node"))
    return (
        stars.select("node", F.col("near").alias("component"))
        .unionByName(roots.unionByName(alone).select("node", F.col("node").alias("component")))
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def grouped_members(membership: DataFrame, member: str, carrier: list[str]) -> DataFrame:
    """Group ``member`` values that share a ``carrier`` (directly or through a
    chain of shared carriers). Returns ``member, group_member, group_size``:
    the smallest member of its group and the group's distinct members."""
    carrier_id = F.concat(F.lit("c|"), F.to_json(F.struct(*carrier)))
    edges = membership.select(F.concat(F.lit("m|"), F.col(member)).alias("src"), carrier_id.alias("dst")).distinct()
    components = connected_components(edges)
    members = components.where(F.col("node").startswith("m|")).select(
        F.expr("substring(node, 3)").alias(member), "component"
    )
    groups = members.groupBy("component").agg(
        F.min(member).alias("group_member"), F.count("*").alias("group_size")
    )
    return members.join(groups, "component").select(member, "group_member", "group_size")
