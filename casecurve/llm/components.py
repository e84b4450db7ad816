"""Connected groups of a graph whose links form a distributed table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.storage import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked node: columns ``node`` and ``component`` (its smallest node).

    ``links`` has two long columns, ``a`` and ``b``. Each round merges every node into
    a neighbour and goes on with the links between what remains, so the graph shrinks
    by a constant factor a round. The first round prefers small nodes, which settles
    stars at once; later ones prefer at random, so long chains shrink as fast.
    """
    pair = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    left = stored(links.where("a <> b").select(*pair(F.col("a"), F.col("b"))).distinct(), "links")
    merged: list[DataFrame] = []
    while not merged or not left.isEmpty():
        rank = (lambda c, r=len(merged): F.xxhash64(c, F.lit(r))) if merged else F.col
        step = (
            left.union(left.select("b", "a"))
            .groupBy("a")
            .agg(F.min_by("b", rank("b")).alias("b"))
            .select(F.col("a").alias("node"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("root"))
        )
        merged.append(step := stored(step, "merged"))
        ends = [step.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"]
        left = left.join(ends[0], "a").join(ends[1], "b").where("root_a <> root_b")
        left = stored(left.select(*pair(F.col("root_a"), F.col("root_b"))).distinct(), "links")
    groups = merged.pop()
    while merged:
        groups = merged.pop().join(groups.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
        groups = groups.select("node", F.coalesce("top", "root").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("node").alias("component"))
    return stored(groups.join(smallest, "root").select("node", "component"), "groups")


def links_in_lists(
    postings: DataFrame,
    alike: Callable[[str, str], str],
    confirmed: Callable[[DataFrame], DataFrame],
    comparisons: int = 20,
    candidates: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Confirmed links between members of the same list, enough to connect all that belongs together.

    ``postings`` has a list's ``token``, a member's ``node`` and a struct ``info`` about it.
    ``alike`` gives the SQL condition under which two such structs may be linked at all;
    ``confirmed`` keeps the linked ones among pairs of nodes ``a`` and ``b``.

    Each list has one of its members as its middle, and each node is first compared with one
    middle of its lists: a group of near copies then hangs together without all its pairs.
    This is repeated, with other members, as long as it saves much; then all pairs that are
    not connected yet are compared. Up to ``comparisons`` of these for each member of a list
    are held to cost less than another repetition.

    All pairs of a long list are many. Where a caller can tell which of them may be linked,
    ``candidates`` gives these pairs instead, from a table of each ``node`` that is left and its ``component``.
    """
    shared = postings.groupBy("token").agg(F.count("*").alias("members")).where("members > 1")
    postings = stored(postings.join(shared.select("token"), "token", "left_semi"), "lists")
    apart, links, order, rows_left = postings.withColumn("component", F.col("node")), None, "node", None
    while True:
        middle = apart.groupBy("token").agg(F.expr(f"min_by(struct(node, info, component), {order})").alias("m"))
        pairs = apart.join(middle, "token").where("component <> m.component").where(alike("info", "m.info"))
        pairs = pairs.groupBy("node").agg(F.expr(f"min_by(m.node, {order.replace('node', 'm.node')})").alias("middle"))
        found = stored(confirmed(pairs.select(*_ordered("node", "middle")).distinct()), "confirmed")
        links = found if links is None else links.union(found)
        apart = stored(_still_apart(postings, connected_groups(links)), "apart")
        before, rows_left = rows_left, apart.agg(F.coalesce(F.sum("others"), F.lit(0))).first()[0]
        if rows_left <= comparisons * apart.count() or (before is not None and rows_left > before // 2):
            break
        order = f"xxhash64(node, token, {rows_left})"
    if candidates is not None:
        pairs = candidates(apart.select("node", "component").distinct())
        return links.union(stored(confirmed(pairs), "confirmed"))
    other = apart.select("token", *(F.col(c).alias(f"{c}_b") for c in ("node", "info", "component")))
    pairs = apart.where("component <> main").join(other, "token").where("component <> component_b").where(alike("info", "info_b"))
    return links.union(stored(confirmed(pairs.select(*_ordered("node", "node_b")).distinct()), "confirmed"))


def _ordered(a: str, b: str):
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _still_apart(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The posting lists whose members are not all connected.

    Adds each member's component, the list's largest component (``main``) and the
    number of members to compare it with: all ``others``, unless it is in the largest.
    """
    placed = postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("token", "component").agg(F.count("*").alias("size"))
    lists = parts.groupBy("token").agg(F.max_by("component", "size").alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts"))
    others = F.when(F.col("component") == F.col("main"), 0).otherwise(F.col("size"))
    return placed.join(lists.where("parts > 1"), "token").select("token", "node", "info", "component", "main", others.alias("others"))
