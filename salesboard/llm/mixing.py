"""Choose documents so that sources take part by target weights, with DataFrame operations only.

Sources stand in a tree, such as domain, language, source. The token budget flows down it: siblings
share their parent's budget by weight, none takes more than its documents hold over `max_epochs`
passes, and what one cannot take goes to its siblings first, then to those of its ancestors. A
leaf's budget buys whole passes over its documents, then a prefix of one more pass in an order
seeded anew for each pass.

Weights are compared among siblings; a missing one counts as 1, and 0 leaves a branch out. Null
levels form a branch of their own. Null and empty texts cost no tokens and come with the prefix they
stand in. Rows alike in id and text stand in one place of the order and go together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from salesboard.llm.components import cut, stored

#: Documents of a leaf whose order is worked out at once, on average.
SLICE = 10_000


def token_count(text: str) -> Column:
    """Tokens as the budget counts them: runs of anything but white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def _place(seed: int, passes: str, text_hash: Column) -> Column:
    """Where a document stands in the pass after its leaf's whole ones: 0 to 2 ** 63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), passes, "doc_id", text_hash), 1)


def _share_out(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: int) -> DataFrame:
    """Add `budget` to the leaves (levels, capacity): siblings fill up evenly by weight."""
    above = F.struct(F.lit(0).alias("root"))
    weight_of = {level: F.lit(1.0) for level in levels}
    for level in levels:
        if own := weights.get(level):
            weight_of[level] = F.coalesce(F.create_map(*(F.lit(x) for name, w in own.items() for x in (name, float(w))))[F.col(level)], F.lit(1.0))
    taken = F.least(F.lit(1.0), *weight_of.values()) > 0  # a leaf below a branch of weight 0 has room for nothing
    parts = leaves.withColumns({"capacity": F.when(taken, F.col("capacity")).otherwise(0), "budget": F.lit(float(budget))})
    for depth, level in enumerate(levels):
        weight = weight_of[level]
        path = [above, *(F.col(x) for x in levels[:depth])]
        nodes = parts.groupBy(*levels[: depth + 1]).agg(F.sum("capacity").alias("room"), F.first("budget").alias("given")).withColumn("weight", weight)
        nodes = nodes.withColumn("full_at", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")))
        order = [F.col("full_at").asc_nulls_last(), F.col(level)]
        before = Window.partitionBy(*path).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        onward = Window.partitionBy(*path).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
        nodes = nodes.withColumns({"filled": F.coalesce(F.sum("room").over(before), F.lit(0)), "weight_left": F.sum("weight").over(onward)})
        # Those that are full first take their room; the rest divide what remains by weight.
        full = F.coalesce(F.col("filled") + F.col("full_at") * F.col("weight_left") <= F.col("given"), F.lit(False))
        rate = F.min(F.when(~full & (F.col("weight") > 0), F.struct("full_at", ((F.col("given") - F.col("filled")) / F.col("weight_left")).alias("rate")))).over(
            Window.partitionBy(*path)
        )
        nodes = nodes.withColumn("share", F.when(full, F.col("room")).when(F.col("weight") > 0, F.col("weight") * rate["rate"]).otherwise(0.0))
        shares = nodes.select(*(F.col(x).alias(f"_{x}") for x in levels[: depth + 1]), "share")
        same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in levels[: depth + 1]]
        parts = parts.join(shares, same).select(*levels, *(c for c in parts.columns if c not in (*levels, "budget")), F.col("share").alias("budget"))
    return parts


def mix_sources(
    documents: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0
) -> DataFrame:
    """The rows of documents (doc_id, text and the levels) that the budget buys, with `epoch` added.

    The budget is budget_share times the tokens of all documents. A row comes once for each pass that
    holds it; epochs count from 0. An existing column `epoch` is replaced.
    """
    levels = list(levels)
    documents = documents.drop("epoch")
    sizes = cut(documents.select(*levels, "doc_id", F.xxhash64("text").alias("text_hash"), token_count("text").alias("tokens")))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    leaves = sizes.groupBy(*levels).agg(F.sum("tokens").alias("held"), F.count(F.lit(1)).alias("rows")).withColumn("capacity", F.col("held") * max_epochs)
    budgets = _share_out(leaves, levels, weights, int(total * budget_share))
    passes = F.when(F.col("held") > 0, F.floor((F.col("budget") + 1e-6 * F.col("held")) / F.col("held"))).otherwise(0).cast("int")
    plan = stored(
        budgets.withColumn("passes", passes)
        .withColumn("rest", F.floor(F.col("budget") - F.col("passes") * F.col("held")))
        .withColumn("slices", F.ceil(F.col("rows") / SLICE))
        .select(*(F.col(x).alias(f"_{x}") for x in levels), "passes", "rest", "slices")
    )
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in levels]
    leaf = [f"_{x}" for x in levels]
    placed = (
        sizes.join(plan.where("rest > 0"), same)
        .withColumn("place", _place(seed, "passes", F.col("text_hash")))
        .withColumn("slice", F.least(F.floor(F.col("place") / 2.0**63 * F.col("slices")), F.col("slices") - 1))
    )
    slices = placed.groupBy(*leaf, "slice", "rest").agg(F.sum("tokens").alias("held"), F.max("place").alias("last"))
    so_far = Window.partitionBy(*leaf).orderBy("slice")
    slices = slices.withColumn("spent", F.sum("held").over(so_far) - F.col("held"))
    # The slice in which the budget ends is gone through document by document; those before it are in whole.
    border = slices.where("spent <= rest and spent + held > rest").select(*(F.col(x).alias(f"_{x}") for x in leaf), F.col("slice").alias("_slice"), "spent")
    inside = placed.join(border, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in leaf] + [F.col("slice") == F.col("_slice")])
    running = F.col("spent") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ends = (
        slices.where("spent + held <= rest")
        .select(*leaf, "last")
        .unionByName(inside.withColumn("running", running).where("running <= rest").select(*leaf, F.col("place").alias("last")))
        .groupBy(*leaf)
        .agg(F.max("last").alias("last"))
    )
    ends = ends.select(*(F.col(x).alias(f"_{x}") for x in leaf), "last")
    cuts = plan.join(ends, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in leaf], "left").select(
        *(F.col(x).alias(f"_{x}") for x in leaf), F.col("passes").alias("__passes"), F.coalesce("last", F.lit(-1)).alias("__last")
    )
    times = F.col("__passes") + F.when(_place(seed, "__passes", F.xxhash64("text")) <= F.col("__last"), 1).otherwise(0)
    chosen = documents.join(stored(cuts), [F.col(x).eqNullSafe(F.col(f"__{x}")) for x in levels]).withColumn("__times", times).where("__times > 0")
    return chosen.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__times") - 1))).select(*documents.columns, "epoch")
