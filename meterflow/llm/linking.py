"""Groups of linked nodes, from buckets of candidates, without comparing all pairs.

``connect`` takes nodes placed in buckets (bands of a sketch, blocks of a hash)
and finds the connected groups of all links between nodes that share a bucket.
It first tests every member against one pivot of its bucket, then those of buckets
that still hold several groups against a few more. Members that are already
connected need no further test, so what remains is every pair of a bucket whose
ends are still in different groups; all of those are tested, so no link that could
join two groups is missed. In a bucket of ``n`` near copies this takes a few times
``n`` tests instead of ``n * n``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.workspace import Workspace

# Against how many members those of buckets with several groups are tested before all pairs left are.
HUBS = 16


def components(space: Workspace, edges: DataFrame, name: str) -> DataFrame:
    """``(node, component)`` for each node of ``edges(a, b)`` but the smallest of its group.

    ``component`` is the smallest node reachable. Nodes move to the smallest
    neighbour of their neighbours in alternating large-star and small-star
    steps, so paths shorten by a constant factor each time; a node with very
    many neighbours is only ever the key of a minimum, which combines map-side.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    links = space.write(links, f"{name}-0")
    step, seen = 0, None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = space.write(small.union(low).distinct(), f"{name}-{step + 1}")
        space.drop(f"{name}-{step}")
        links, step, seen = after, step + 1, state


def _merged(space: Workspace, group: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``group(node, component)`` after further links ``(a, b)``."""
    ends = (
        links.join(group.toDF("a", "la"), "a", "left").join(group.toDF("b", "lb"), "b", "left")
        .select(F.coalesce("la", "a").alias("a"), F.coalesce("lb", "b").alias("b"))
    )
    merged = components(space, ends, f"{name}-links").toDF("component", "root")
    moved = group.join(merged, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    # The smallest nodes of groups that merged were no rows of ``group``; they move as well.
    return space.write(moved.union(merged.toDF("node", "component")), f"{name}-group")


def _mixed(space: Workspace, shared: DataFrame, group: DataFrame, name: str) -> DataFrame:
    """Members of buckets that hold several groups, with their ``label`` and that of the largest group, ``main``."""
    labelled = shared.join(group, "node", "left").withColumn("label", F.coalesce("component", "node"))
    labelled = space.write(labelled.select("bucket", "node", "trait", "label"), f"{name}-labelled")
    mixed = (
        labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
        .filter("labels > 1").drop("labels")
    )
    mixed = space.write(labelled.join(mixed, "bucket"), name)
    space.drop(f"{name}-labelled")
    return mixed


def connect(
    space: Workspace,
    members: DataFrame,
    verify: Callable[[DataFrame, str], DataFrame],
    near: Callable[[Column, Column], Column],
    verify_buckets: Callable[[DataFrame], DataFrame] | None = None,
    finer: tuple[Callable[[DataFrame], DataFrame], Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """``(node, component)`` of every node linked to a smaller one.

    ``members`` holds ``(bucket, node, trait)`` with one trait a node. ``near(trait, trait)`` is a cheap test that every linked pair passes;
    ``verify(pairs, name)`` gets ``(a, b)`` and returns those that are linked.
    ``verify_buckets`` may take over the second part: it gets the buckets that
    still hold several groups as ``(bucket, node, trait, label)`` and returns
    links that connect all linked nodes of a bucket. ``finer`` may instead give
    those nodes a ``trait`` that tells more: a function from ``(node)`` to ``(node,
    trait)``, and a test of such traits in place of ``near``.
    """
    # One sort by bucket finds those that hold several nodes, and their pivots; all others are never stored.
    bucket = Window.partitionBy("bucket")
    pivot = F.min(F.struct("node", "trait")).over(bucket)
    shared = members.select("bucket", "node", "trait", pivot.alias("pivot"), F.count("*").over(bucket).alias("n"))
    shared = space.write(shared.filter("n > 1"), "shared")
    star = (
        shared.filter("node != pivot.node").filter(near(F.col("trait"), F.col("pivot.trait")))
        .select(F.col("pivot.node").alias("a"), F.col("node").alias("b"))
        .distinct()
    )
    tested = space.write(star, "star-pairs")
    group = components(space, verify(tested, "star"), "star-links")
    mixed = _mixed(space, shared.filter("n > 2"), group, "mixed")
    space.drop("shared")
    if verify_buckets:
        return _merged(space, group, verify_buckets(mixed.drop("main")), "rest")

    def untested(one: DataFrame, two: DataFrame, apart: str, name: str) -> DataFrame:
        x, y = one.alias("x"), two.alias("y")
        pairs = (
            x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & F.expr(apart) & near(F.col("x.trait"), F.col("y.trait")))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .distinct()
        )
        return space.write(pairs.join(tested, ["a", "b"], "left_anti"), name)

    if finer:
        traits, near = finer
        mixed = space.write(mixed.drop("trait").join(traits(mixed.select("node").distinct()), "node"), "mixed-finer")
    # Near copies that differ from the pivot by a little too much mostly link to another member of its group.
    hubs = mixed.withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("node")))).filter(F.col("place") <= HUBS)
    pairs = untested(mixed, hubs, "x.label != y.label", "hub-pairs")
    group = _merged(space, group, verify(pairs, "hubs"), "hubs")
    tested = tested.union(pairs)
    mixed = _mixed(space, mixed.select("bucket", "node", "trait"), group, "mixed-left")
    outside = mixed.filter("label != main")
    rest = untested(outside, mixed, "x.label != y.label AND (y.label = y.main OR x.node < y.node)", "rest-pairs")
    return _merged(space, group, verify(rest, "rest"), "rest")
