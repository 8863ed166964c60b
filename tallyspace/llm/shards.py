"""Place documents on shards through a weighted tree of regions, racks and shards.

At every level each child draws a number for the document, from a hash of the document's
key and the child's name, scaled by the child's weight; the smallest draw wins.  A key goes
to a child with a probability in proportion to its weight, and a changed weight moves keys
only into or out of that child.  All of it runs as column expressions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.session import materialize

Tree = Mapping[str, "Tree"] | Mapping[int, float]


def even_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> dict:
    """Shards 0 to ``shards`` - 1 of weight 1, filled into racks and regions in order."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """``tree`` and one more shard in a region of its own, so that rows move only into the new shard.

    A shard added to an existing rack would also draw rows into its region that then settle on
    its neighbours.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def total_weight(node: Tree | float) -> float:
    return sum(map(total_weight, node.values())) if isinstance(node, Mapping) else float(node)


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard of ``key``: an expression that descends ``tree`` by weighted draws.  Null keys share a shard."""

    def draw(name: object, weight: float) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 11) + 0.5) * F.lit(2.0**-53)
        return -F.log(share) / F.lit(weight)

    children = [(name, child) for name, child in tree.items() if total_weight(child) > 0]
    draws = F.array(*(draw(name, total_weight(child)) for name, child in children))
    chosen = F.array_position(draws, F.array_min(draws))
    placed = None
    for i, (name, child) in enumerate(children, 1):
        below = shard_of(key, child, f"{path}/{name}") if isinstance(child, Mapping) else F.lit(int(name))
        placed = F.when(chosen == i, below) if placed is None else placed.when(chosen == i, below)
    return placed


def place_documents(docs: DataFrame, tree: Tree, grown_tree: Tree) -> DataFrame:
    """Shard and slot of every row: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    The doc_id alone decides a row's shard in ``tree`` (``law`` is "key") and in ``grown_tree``.
    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.  Slots number a
    shard's rows from 0 without gaps; repeated rows take a slot each.

    Slots come from short runs of rows: hashing splits each shard into about as many runs as a run
    has rows, so that neither a run nor the list of runs outgrows a task.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    key = F.col("doc_id").cast("long")
    rows = materialize(
        docs.select(
            key.alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(key, tree).alias("shard"),
            shard_of(key, grown_tree).alias("grown_shard"),
        ),
        "placed-documents",
    )
    runs = max(1, int(rows.count() ** 0.5))
    rows = rows.withColumn("run", F.pmod(F.xxhash64(F.lit("run"), "doc_id"), F.lit(runs)))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")
    )
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")) - 1
    numbered = rows.withColumn("in_run", in_run).join(firsts, ["shard", "run"])
    slot = (F.col("first") + F.col("in_run")).alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", slot, "grown_shard")
