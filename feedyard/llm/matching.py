"""Groups of similar things that meet at shared signatures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.components import components
from feedyard.llm.storage import stored

FEW = 16  # nodes up to which a signature lists its pairs one by one
BLOCK = 256  # nodes of a larger signature that stand in one row while they are compared


def _close_pairs(left: DataFrame, facts: DataFrame, close: Callable) -> DataFrame:
    """Pairs (a, b) of nodes that share a signature, are in different groups and pass ``close``.

    The nodes of a signature are dealt into blocks, each held by one row. Two blocks are compared
    within a row, so only pairs that pass become rows of their own. A large group has blocks to itself,
    which never meet one another.
    """
    alone = F.col("count") > BLOCK
    groups = left.groupBy("sig", "group").count().select("sig", "group", "count", F.when(alone, F.col("group")).otherwise(0).alias("pool"), alone.alias("alone"))
    pools = groups.groupBy("sig", "alone", "pool").agg(F.ceil(F.sum("count") / BLOCK).cast("int").alias("blocks"))
    names = [name for name in facts.columns if name != "node"]
    dealt = (left.select("sig", "node", "group").join(groups.join(pools, ["sig", "alone", "pool"]), ["sig", "group"]).join(facts, "node")
             .groupBy("sig", F.struct("alone", "pool", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("part")).alias("block"))
             .agg(F.collect_list(F.struct("node", "group", *names)).alias("nodes")))
    low, high = (dealt.select("sig", F.col("block").alias(f"{side}_block"), F.col("nodes").alias(side)) for side in ("low", "high"))
    passing = lambda x, y: (x["group"] != y["group"]) & ((F.col("low_block") != F.col("high_block")) | (x["node"] < y["node"])) & close(x.getItem, y.getItem)
    pairs = F.flatten(F.transform("low", lambda x: F.transform(
        F.filter("high", lambda y: passing(x, y)), lambda y: F.struct(F.least(x["node"], y["node"]).alias("a"), F.greatest(x["node"], y["node"]).alias("b")))))
    one_group = F.col("low_block.alone") & F.col("high_block.alone") & (F.col("low_block.pool") == F.col("high_block.pool"))
    return low.join(high, "sig").where((F.col("low_block") <= F.col("high_block")) & ~one_group).select(F.inline(pairs))


def similar_groups(signatures: DataFrame, facts_of: Callable, near: Callable, exact: Callable, *, percent: int = 0, rounds: int = 2) -> DataFrame:
    """Components of the nodes that share a signature and pass ``exact``: columns node, component.

    ``signatures`` has sig, node, copies (how often the node occurs; rows that repeat a node are
    summed) and size; nodes are only compared if the smaller one has ``percent`` hundredths of the
    larger one's size. ``facts_of(nodes)`` gives the rows of ``nodes`` their facts, and ``near(a, b)``
    is a condition on the facts of two nodes, given as functions from a column name to a column; pairs
    that fail it are taken as different. ``exact(pairs)`` keeps the similar pairs of (a, b).

    First each node is compared with one node of every signature it has, ``rounds`` times with
    another one. That joins large groups of near copies at a cost in proportion to their size. The
    first one is the node with most copies, often the original that the others were changed from.
    Then only signatures with nodes in different components are left. The nodes of crowded ones are
    compared in blocks by ``near``. Pairs that pass, and all pairs of the others, are compared by
    ``exact``, so no link between components is lost.
    """
    # Counting the other columns makes both uses of the signatures alike, so that Spark computes them once.
    shared = (signatures.groupBy("sig").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.expr("count(copies, size)").alias("rows"))
              .where("low < high and rows > 0").select("sig"))
    met = stored(signatures.join(shared, "sig").groupBy("sig", "node").agg(F.sum("copies").alias("copies"), F.first("size").alias("size")), "signatures")
    as_large = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    links = groups = compared = None
    left = met.select("sig", "node", F.col("node").alias("group"), "copies", "size")
    for number in range(rounds):
        order = F.struct(F.lit(0) if number else F.col("copies"), F.xxhash64("node", F.lit(number)))
        hubs = left.groupBy("sig").agg(F.max_by(F.struct("node", "group", "size"), order).alias("hub"))
        star = left.join(hubs, "sig").where((F.col("group") != F.col("hub.group")) & as_large("size", "hub.size"))
        star = star.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
        star = stored(star if compared is None else star.join(compared, ["a", "b"], "left_anti"), "compared")
        found = stored(exact(star), "pairs")
        links, compared = (found, star) if links is None else (links.union(found), compared.union(star))
        groups = components(links)
        # A signature is done when its nodes are in one component, or were a single pair.
        left = met.join(groups, "node", "left").select("sig", "node", F.coalesce("component", "node").alias("group"), "copies", "size")
        open_ = left.groupBy("sig").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("nodes")).where("low < high and nodes > 2").select("sig")
        left = stored(left.join(open_, "sig"), "left")
        if left.isEmpty():
            return groups
    crowded = left.groupBy("sig").agg(F.count("*").alias("nodes")).where(F.col("nodes") > FEW).select("sig")
    many = stored(left.join(crowded, "sig"), "crowded")
    facts = stored(facts_of(many.select("node", "size").distinct()), "facts")
    a, b = (left.join(crowded, "sig", "left_anti").select("sig", *[F.col(name).alias(f"{mark}_{name}") for name in ("node", "group", "size")]) for mark in "ab")
    pairs = (a.join(b, "sig").where((F.col("a_node") < F.col("b_node")) & (F.col("a_group") != F.col("b_group")) & as_large("a_size", "b_size"))
             .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    pairs = pairs.union(_close_pairs(many, facts, lambda a, b: as_large(a("size"), b("size")) & near(a, b))).distinct()
    more = stored(exact(pairs.join(compared, ["a", "b"], "left_anti")), "pairs")
    return groups if more.isEmpty() else components(links.union(more))
