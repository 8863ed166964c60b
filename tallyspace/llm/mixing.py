"""Mix sources to target weights through a tree of domains, languages and sources.

The budget is split from the root down.  Each node gets its share by weight, but never more than
its documents can give in ``max_epochs`` passes; what one node can't use goes to its siblings, and
only what they can't use either goes further up.  A leaf then takes a prefix of an endless seeded
stream: all its documents in random order, again in another order, and so on.

Only sums per leaf reach Spark's driver.  The prefix's end is found from hashes and token counts,
so texts are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.session import materialize

LEVELS = ("domain", "lang", "source")


def split_budget(budget: int, weights: Sequence[float], limits: Sequence[int]) -> list[int]:
    """Whole-number shares of ``budget`` by weight, none above its limit; shortages go to the others."""
    shares = [0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0 and limits[i] > 0]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if limits[i] <= budget * weights[i] / total]
        for i in full:
            shares[i] = limits[i]
        budget -= sum(limits[i] for i in full)
        open_ = [i for i in open_ if i not in full]
        if not full:
            done, upto = 0, 0.0
            for i in open_:
                upto += weights[i]
                shares[i] = min(limits[i], round(budget * upto / total) - done)
                done += shares[i]
            break
    return shares


def plan_leaves(leaves: Mapping[tuple, int], budget: int, weights: Mapping[tuple, float], max_epochs: int) -> dict[tuple, int]:
    """Tokens for each leaf.  ``leaves``: tokens by path; ``weights``: by path or its beginning, 1 if not listed.

    A leaf gets nothing if it or a node above it weighs nothing, and its tokens then count nowhere.
    """
    plan = dict.fromkeys(leaves, 0)
    leaves = {path: n for path, n in leaves.items() if all(weights.get(path[: i + 1], 1.0) > 0 for i in range(len(path)))}

    def descend(path: tuple, below: list[tuple], share: int) -> None:
        if len(path) == len(below[0]):
            plan[path] = share
            return
        children: dict[tuple, list[tuple]] = {}
        for leaf in below:
            children.setdefault(leaf[: len(path) + 1], []).append(leaf)
        limits = [max_epochs * sum(leaves[leaf] for leaf in own) for own in children.values()]
        shares = split_budget(share, [weights.get(child, 1.0) for child in children], limits)
        for (child, own), part in zip(children.items(), shares):
            descend(child, own, part)

    if leaves:
        descend((), sorted(leaves, key=repr), budget)
    return plan


def leaf_shares(mixed: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], tokens: Column) -> DataFrame:
    """For each leaf of a mixture, its share of all tokens and the share that its weights alone ask for: share, target.

    A leaf falls short of its target where its documents would have to be repeated too often.
    """
    paths = [level.cast("string").alias(name) for name, level in levels.items()]
    rows = mixed.groupBy(*paths).agg(F.sum(tokens).alias("tokens")).collect()
    taken = {tuple(r[:-1]): r["tokens"] for r in rows}
    whole = 10**12
    targets = plan_leaves(dict.fromkeys(taken, whole), whole, weights, 1)
    total = sum(taken.values()) or 1
    shares = [(*path, n / total, targets[path] / whole) for path, n in taken.items()]
    return mixed.sparkSession.createDataFrame(shares, ", ".join(f"{name} string" for name in levels) + ", share double, target double")


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float],
    tokens: Column,
    budget_ratio: float = 1.0,
    max_epochs: int = 4,
    seed: int = 42,
) -> DataFrame:
    """The rows of ``docs`` in the mix, each once per epoch it is taken in, with a column ``epoch`` from 0.

    ``levels`` gives each level's value by name, from the root down, and ``tokens`` the size of each
    document.  The budget is ``budget_ratio`` times the tokens of all documents.  A leaf's last document is taken whole, so a
    leaf may exceed its budget by less than one document; rows that share a doc_id stay together.
    Null level values form a group of their own.  Documents without tokens are taken once if their
    leaf gets any budget.  A column ``epoch`` of the input is replaced; other columns stay as they are.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    paths = [level.cast("string").alias(name) for name, level in zip(names, levels.values())]

    def order(epoch: Column | int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(epoch) if isinstance(epoch, int) else epoch, "doc_id")

    spark = docs.sparkSession
    sized = materialize(docs.select(*paths, "doc_id", tokens.alias("tokens")), "document-tokens")
    totals = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).collect()
    leaves = {tuple(r[name] for name in names): r for r in totals}
    sizes = {path: r["tokens"] for path, r in leaves.items()}
    shares = plan_leaves(sizes, round(budget_ratio * sum(sizes.values())), weights, max_epochs)

    plan = []
    for path, share in shares.items():
        epochs, rest = divmod(share, sizes[path]) if sizes[path] else (1, 0)
        if rest or epochs:
            plan.append((*path, epochs, rest, max(1, int(leaves[path]["rows"] ** 0.5))))
    columns = ", ".join(f"{name} string" for name in names)
    leaf_plan = spark.createDataFrame(plan, f"{columns}, epochs long, rest long, slices long")

    def same_leaf(left: DataFrame, right: DataFrame) -> Column:
        match = F.lit(True)
        for name in names:
            match &= left[name].eqNullSafe(right[name])
        return match

    # The last epoch's prefix ends inside one slice of the leaf's hash range; only that slice is sorted.
    ending = sized.join(F.broadcast(leaf_plan), same_leaf(sized, leaf_plan)).where("rest > 0")
    ending = ending.select(*(leaf_plan[n] for n in names), "rest", "slices", "tokens", order(F.col("epochs")).alias("at"))
    ending = ending.withColumn("slice", F.floor((F.shiftrightunsigned("at", 11) * F.lit(2.0**-53)) * F.col("slices")))
    ending = ending.withColumn("at", F.shiftrightunsigned("at", 1))
    by_slice = Window.partitionBy(*names).orderBy("slice")
    slices = ending.groupBy(*names, "rest", "slice").agg(F.sum("tokens").alias("in_slice"))
    slices = slices.withColumn("before", F.sum("in_slice").over(by_slice) - F.col("in_slice"))
    last = slices.where("before < rest and before + in_slice >= rest").select(*names, "slice", "before")
    last = spark.createDataFrame(last.collect(), last.schema)
    inside = ending.join(F.broadcast(last), same_leaf(ending, last) & (ending["slice"] == last["slice"]))
    inside = inside.select(*(ending[n] for n in names), "rest", "before", "tokens", "at")
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("at"))
    ends = inside.withColumn("upto", upto).where("upto >= rest").groupBy(*names).agg(F.min("at").alias("end"))
    ends = spark.createDataFrame([(*r[:-1], r["end"]) for r in ends.collect()], f"{columns}, end long")
    final_plan = leaf_plan.join(F.broadcast(ends), same_leaf(leaf_plan, ends), "left").select(
        *(leaf_plan[n] for n in names), "epochs", "end"
    )

    own = [c for c in docs.columns if c != "epoch"]
    row = docs.select(F.struct(*own).alias("row"), F.col("doc_id"), *paths)
    joined = row.join(F.broadcast(final_plan), same_leaf(row, final_plan))
    in_last = F.shiftrightunsigned(order(F.col("epochs")), 1) <= F.col("end")
    taken = F.col("epochs") + F.when(in_last, 1).otherwise(0)
    return joined.where(taken > 0).select("row.*", F.explode(F.sequence(F.lit(0).cast("long"), taken - 1)).alias("epoch"))
