"""Mixing document sources to target weights by budgets that pass down a tree.

The tree's levels are columns, for instance domain, language and source.  A node's token
budget goes to its children by their weights; what a child cannot use goes to its siblings
first, and only what the whole group cannot use to the siblings of their parent.  A leaf
repeats all its documents for every full epoch its budget pays for, and takes the rest from
the start of the next epoch's seeded order.  All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import broadcast_if_small, checkpoint

#: Each epoch's order falls into this many ranges; only the range where a budget ends is sorted.
RANGE_BITS = 12
#: Leaf tables up to this size are sent to all tasks.
BROADCAST_LEAVES = 20_000


def _path(levels: list[str]) -> Column:
    """Text that names a node: the values from the root down, nulls included."""
    return F.to_json(F.array(*(F.col(c).cast("string") for c in levels)), {"ignoreNullFields": "false"})


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: int, max_epochs: int) -> DataFrame:
    """Token budget of every leaf of ``leaves`` (``levels`` and ``supply``, its tokens).

    ``weights`` maps a node's path to its weight among its siblings; others weigh 1.  The
    budgets add up to ``budget`` unless ``max_epochs`` epochs of everything that has weight
    are less.
    """
    import json

    given = {json.dumps(list(path), ensure_ascii=False, separators=(",", ":")): float(w) for path, w in weights.items()}
    pairs = [F.lit(x) for pair in given.items() for x in pair]
    weight = F.coalesce(F.create_map(*pairs)[F.col("node")], F.lit(1.0)) if pairs else F.lit(1.0)
    nodes = leaves.withColumn("room", F.col("supply") * float(max_epochs)).withColumn("budget", F.lit(float(budget)))
    for depth in range(len(levels)):
        parent = _path(levels[:depth]) if depth else F.lit("")
        children = nodes.select("*", parent.alias("parent"), _path(levels[: depth + 1]).alias("node"))
        groups = children.groupBy("parent", "node").agg(F.sum("room").alias("own"), F.first("budget").alias("given")).withColumn("weight", weight)
        # Children fill up in the order of room for each unit of weight; the highest level
        # that the rest reaches is the level of all that are not full.
        order = Window.partitionBy("parent").orderBy(F.expr("try_divide(own, weight)").asc_nulls_last(), "node")
        before = F.coalesce(F.sum("own").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        beyond = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = groups.withColumn("level", F.try_divide(F.col("given") - before, beyond))
        level = level.withColumn("level", F.coalesce(F.max("level").over(Window.partitionBy("parent")), F.lit(0.0)))
        share = level.select("node", F.greatest(F.lit(0.0), F.least("own", F.col("level") * F.col("weight"))).alias("budget"))
        nodes = children.drop("budget", "parent").join(share, "node").drop("node")
    return nodes.drop("room")


def mix(df: DataFrame, id_column: str, tokens: Column, levels: list[str], weights: dict[tuple, float], budget: int, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Documents of a mixture with ``budget`` tokens, each with its number of ``copies`` (1 or more).

    ``tokens`` counts a row's tokens (null as none).  Documents in no epoch are left out.  A
    document is never cut, so a leaf stays within its budget by less than a document.  Rows
    that share an id are placed by their tokens and then together.  Columns named ``copies``
    are replaced; the other columns stay.
    """
    # Names in a struct cannot clash with the working columns beside it.
    rows = df.select(F.struct("*").alias("row"), _path(levels).alias("leaf"), F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long").alias("tokens"), F.col(id_column).alias("id"))
    names = [f"level{i}" for i in range(len(levels))]
    supplies = rows.groupBy("leaf").agg(F.sum("tokens").alias("supply"), *(F.first(F.col(f"row.`{c}`").cast("string")).alias(n) for c, n in zip(levels, names)))
    plan = leaf_budgets(supplies, names, weights, budget, max_epochs)
    full = F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(F.when(F.col("budget").isNotNull(), 1))
    plan = plan.withColumn("full", full.cast("int")).select("leaf", "full", F.greatest(F.lit(0), F.round(F.col("budget") - F.col("full") * F.col("supply"))).cast("long").alias("rest"))
    plan = broadcast_if_small(checkpoint(plan), BROADCAST_LEAVES)

    place = F.xxhash64(F.lit(seed), "full", "id", "tokens")
    placed = rows.join(plan, "leaf").withColumn("place", place).withColumn("range", F.shiftrightunsigned("place", 64 - RANGE_BITS))
    order = Window.partitionBy("leaf").orderBy("range")
    ranges = placed.where("rest > 0").groupBy("leaf", "range", "rest").agg(F.sum("tokens").alias("own")).withColumn("upto", F.sum("own").over(order))
    last = ranges.where("upto > rest").groupBy("leaf").agg(F.min("range").alias("last"), F.min_by(F.col("rest") - F.col("upto") + F.col("own"), "range").alias("left"))
    last = broadcast_if_small(checkpoint(last), BROADCAST_LEAVES)

    placed = placed.join(last, "leaf", "left")
    inside = F.coalesce(F.col("range") < F.col("last"), F.col("rest") > 0)
    whole = placed.where(~F.coalesce(F.col("range") == F.col("last"), F.lit(False))).withColumn("copies", F.col("full") + inside.cast("int"))
    upto = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place", "id"))
    edge = placed.where("range = last").withColumn("upto", upto).withColumn("copies", F.col("full") + (F.col("upto") <= F.col("left")).cast("int"))
    out = whole.select("row", "copies").union(edge.select("row", "copies")).where("copies > 0")
    return out.select(*(F.col(f"row.`{c}`") for c in df.columns if c != "copies"), "copies")
