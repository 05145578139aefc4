"""Audit how document filters interact: what each removes in every order, and its fair share of all removals.

1. Every document gets one bit for each filter that it fails. Documents with equal text fail the same text filters,
   so they are counted together, and only the first of them is no repeat.
2. From the counts by bits, the removals of every coalition of filters are tabulated.
3. A filter's Shapley value is the solution of a least-squares problem: it fits coalition removals by sums over
   members, weighted by the Shapley kernel, with all values together giving what all filters remove. Its normal
   equations do not depend on the counts, so they are solved once, in rationals, for each coalition by itself;
   a part's values are then a whole-number combination of its coalition removals.
4. A step of an order removes the difference between two coalitions.

Null texts count as empty, and null parts as an empty name. Of rows with equal text, the one with the smallest id
comes first (a null id before all others, and one of several rows alike). Labels that are missing or null are
neither good nor toxic; repeated labels of a document count when any is 1. An empty table has no parts, so it gives
no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, Window, functions as F

#: The filter that a document fails when an earlier one has the same text.
REPEATED = "repeated"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on the text alone, by filter letter; E, for repeats, is named by REPEATED."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def shapley_weights(filters: int) -> list[list[int]]:
    """weights[i][s]: how often the removals of coalition s count in filter i's Shapley value times filters!.

    Bit i of s tells whether filter i belongs to it.
    """
    everyone = (1 << filters) - 1
    kernel = {s: Fraction(filters - 1, comb(filters, s.bit_count()) * s.bit_count() * (filters - s.bit_count())) for s in range(1, everyone)}
    has = lambda s, i: s >> i & 1
    # Normal equations with a multiplier for the constraint; one right-hand side for each coalition.
    rows = [[sum((w for s, w in kernel.items() if has(s, i) and has(s, j)), Fraction(0)) for j in range(filters)] + [Fraction(1)] for i in range(filters)]
    rows.append([Fraction(1)] * filters + [Fraction(0)])
    for i in range(filters):
        rows[i] += [kernel.get(s, Fraction(0)) * has(s, i) for s in range(everyone + 1)]
    rows[filters] += [Fraction(int(s == everyone)) for s in range(everyone + 1)]
    for i in range(filters + 1):
        pivot = next(k for k in range(i, filters + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(filters + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [[int(x * factorial(filters)) for x in row[filters + 1 :]] for row in rows[:filters]]


def failure_counts(documents: DataFrame, labels: DataFrame, filters: Mapping[str, Column | str], part: str) -> DataFrame:
    """(part, fails, rows, good, toxic): the documents of each part by the set of filters that they fail.

    filters maps each filter's letter to its condition on the column `text`, or to REPEATED.
    """
    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(into) for c, into in (("quality", "good"), ("toxic", "toxic"))))
    bits, repeat_bit = F.lit(0), 0
    for i, condition in enumerate(filters.values()):
        if isinstance(condition, str):
            repeat_bit = 1 << i
        else:
            bits = bits + F.when(condition, 1 << i).otherwise(0)
    rows = documents.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text"))
    checked = rows.select("doc_id", "part", F.sha2("text", 256).alias("digest"), bits.alias("fails"))
    marked = checked.join(known, "doc_id", "left").select("doc_id", "part", "digest", "fails", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
    # Copies are counted before they meet, so a large group of them is only a few rows, one for each part.
    copies = marked.groupBy("digest", "part", "fails").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), F.min(F.struct("doc_id", "part", "good", "toxic")).alias("first")
    )
    is_first = F.min("first").over(Window.partitionBy("digest")).eqNullSafe(F.col("first"))
    one = lambda c: F.when(F.col("is_first"), c).otherwise(F.lit(0))
    split = copies.withColumn("is_first", is_first).select(
        "part",
        F.explode(
            F.array(
                F.struct("fails", one(F.lit(1)).alias("rows"), one(F.col("first.good")).alias("good"), one(F.col("first.toxic")).alias("toxic")),
                F.struct(
                    F.col("fails").bitwiseOR(F.lit(repeat_bit)).alias("fails"),
                    (F.col("rows") - one(F.lit(1))).alias("rows"),
                    (F.col("good") - one(F.col("first.good"))).alias("good"),
                    (F.col("toxic") - one(F.col("first.toxic"))).alias("toxic"),
                ),
            )
        ).alias("c"),
    )
    return split.groupBy("part", "c.fails").agg(*(F.sum(f"c.{x}").alias(x) for x in ("rows", "good", "toxic")))


def audit_filters(counts: DataFrame, letters: Sequence[str]) -> DataFrame:
    """One row for each part, order of the filters and step, from the table that failure_counts returns.

    Document counts: kept after the step, removed by it, redundant (failing its filter but removed before),
    unique_fails (failing its filter only), good_lost and toxic_lost (removed by it, with that label); shapley is
    what its filter removes, summed over all orders.
    """
    everyone = (1 << len(letters)) - 1
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    coalitions = (
        counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone))))
        .groupBy("part", "coalition")
        .agg(F.sum("rows").alias("documents"), *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(into) for c, into in (("rows", "removed"), ("good", "good"), ("toxic", "toxic"))))
    )
    weighted = [F.sum(F.col("removed") * F.lit(weights)[F.col("coalition")]) for weights in shapley_weights(len(letters))]
    parts = coalitions.groupBy("part").agg(
        F.max("documents").alias("documents"),
        F.map_from_entries(F.collect_list(F.struct("coalition", F.struct("removed", "good", "toxic")))).alias("lost"),  # one entry a coalition
        F.array(*weighted).alias("shapley"),
    )
    orders = F.explode(F.lit(["".join(order) for order in permutations(letters)]))
    steps = parts.select("*", orders.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    place = [F.instr("filter_order", letter) for letter in letters]
    among = lambda inside: sum((F.when(inside(at), 1 << i).otherwise(0) for i, at in enumerate(place)), F.lit(0))
    steps = steps.withColumns({"before": among(lambda at: at < F.col("step")), "own": among(lambda at: at == F.col("step"))})
    lost = lambda coalition, what: F.col("lost")[coalition][what]
    after = F.col("before") + F.col("own")
    step_loss = lambda what: lost(after, what) - lost(F.col("before"), what)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - lost(after, "removed")).alias("kept"),
        step_loss("removed").alias("removed"),
        (lost(F.col("own"), "removed") - step_loss("removed")).alias("redundant"),
        (lost(F.lit(everyone), "removed") - lost(F.lit(everyone) - F.col("own"), "removed")).alias("unique_fails"),
        step_loss("good").alias("good_lost"),
        step_loss("toxic").alias("toxic_lost"),
        F.col("shapley")[F.log2("own").cast("int")].alias("shapley"),
    )
