"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Distinct fingerprints form a binary trie.  Its upper part is cut into subtries of bounded size,
and each pair of subtries whose known bits differ little enough goes to one task, which walks both
from the top together: it adds up the bits in which two nodes differ and drops the pair as soon as
they are too many.  A task returns links that connect what it found, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspace.functions.shipping import ship_by_value
from tallyspace.llm.components import connected_components
from tallyspace.session import materialize

BITS = 64
PAIRS_AT_ONCE = 1_000_000


def text_fingerprint(text: str, shingle_words: int, seed: int) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles, repeats included; 0 without words.

    Only A-Z are lower-cased, and words end at ASCII white space.  A text of fewer words is one shingle.
    """
    import xxhash

    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else (words,)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], dtype=">u8")
    ones = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42, *others: Column) -> DataFrame:
    """doc_id, fingerprint (a signed 64-bit integer) and ``others`` of every row; a null text counts as empty."""

    @F.arrow_udf(T.LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or "", shingle_words, seed) for t in texts], pa.int64())

    return docs.select(F.col("doc_id").cast("long"), fingerprint("text").alias("fingerprint"), *others)


def subtries(prints: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First fingerprint (unsigned) and depth of subtries that cover the trie with up to ``most`` fingerprints each.

    Counts come down from Spark 16 bits at a time, and only below prefixes that hold too many.
    """
    found: list[tuple[int, int]] = []
    crowded = [0]
    for depth in range(16, BITS + 1, 16):
        prefix = F.shiftrightunsigned("fingerprint", BITS - depth)
        inside = prints if depth == 16 else prints.where(F.shiftrightunsigned("fingerprint", BITS + 16 - depth).isin(crowded))
        counts = {r[0] % 2**depth: r[1] for r in inside.groupBy(prefix).count().collect()}
        levels = [counts]
        for _ in range(16):
            above: dict[int, int] = {}
            for p, n in levels[-1].items():
                above[p >> 1] = above.get(p >> 1, 0) + n
            levels.append(above)
        open_ = list(levels.pop())
        for level in range(depth - 15, depth + 1):
            nodes = levels.pop()
            open_ = [child for p in open_ for child in (2 * p, 2 * p + 1) if child in nodes]
            found += [(p << (BITS - level), level) for p in open_ if nodes[p] <= most or level == BITS]
            open_ = [p for p in open_ if nodes[p] > most and level < BITS]
        crowded = [p if p < 2**63 else p - 2**64 for p in open_]
        if not crowded:
            break
    found.sort()
    return np.array([p for p, _ in found], np.uint64), np.array([d for _, d in found], np.int64)


def near_subtries(own: int, starts: np.ndarray, depths: np.ndarray, most_bits: int) -> np.ndarray:
    """Subtries whose known bits differ from those of subtrie ``own`` in at most ``most_bits`` places."""
    known = (BITS - np.minimum(depths, depths[own])).astype(np.uint64)
    differing = np.where(known < BITS, (starts ^ starts[own]) >> np.minimum(known, np.uint64(BITS - 1)), np.uint64(0))
    return np.flatnonzero(np.bitwise_count(differing) <= most_bits)


def link(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b; ``roots`` then holds the smallest member of every group."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def walk_pairs(prints: np.ndarray, sides: np.ndarray, most_bits: int) -> np.ndarray:
    """For each of the sorted distinct ``prints``, the smallest one that links connect it to, by position.

    ``sides`` tells the two subtries apart; with two of them, only links between them are looked for.
    """
    roots = np.arange(len(prints))
    other_side = np.flatnonzero(sides != sides[0])
    middle = prints[other_side[0]] if len(other_side) else None
    nodes = [np.unique(prints >> np.uint64(BITS - depth)) if depth else np.zeros(1, np.uint64) for depth in range(BITS + 1)]
    children = []
    for depth in range(BITS):
        below = nodes[depth + 1]
        at = [np.searchsorted(below, nodes[depth] * np.uint64(2) + np.uint64(bit)) for bit in (0, 1)]
        at = [np.where(below[np.minimum(i, len(below) - 1)] == nodes[depth] * np.uint64(2) + np.uint64(bit), i, -1) for bit, i in enumerate(at)]
        children.append(at)
    waiting = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int8))]
    while waiting:
        depth, a, b, bits = waiting.pop()
        if depth == BITS:
            link(roots, a, b)
            continue
        found = []
        for x in (0, 1):
            for y in (0, 1):
                near = bits + (x != y) <= most_bits
                ca, cb = children[depth][x][a[near]], children[depth][y][b[near]]
                exists = (ca >= 0) & (cb >= ca)  # each pair once; a node is also paired with itself
                found.append((ca[exists], cb[exists], bits[near][exists] + np.int8(x != y)))
        a, b, bits = (np.concatenate(c) for c in zip(*found))
        if middle is not None:  # one node on each side
            split = np.searchsorted(nodes[depth + 1], middle >> np.uint64(BITS - depth - 1))
            across = (a <= split) & (b >= split)
            a, b, bits = a[across], b[across], bits[across]
        for i in range(0, len(a), PAIRS_AT_ONCE):
            waiting.append((depth + 1, a[i : i + PAIRS_AT_ONCE], b[i : i + PAIRS_AT_ONCE], bits[i : i + PAIRS_AT_ONCE]))
    return roots


def fingerprint_links(prints: DataFrame, most_bits: int, subtrie_size: int = 1000) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values with at most ``most_bits`` differing bits.

    Subtries hold ``subtrie_size`` fingerprints or, in large tables, more with the square root of all, so
    that each fingerprint meets few of them.
    """
    count = prints.count()
    if not count:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    starts, depths = subtries(prints, max(subtrie_size, 8 * int(count**0.5)))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            own = np.searchsorted(starts, values.view(np.uint64), side="right") - 1
            for subtrie in np.unique(own).tolist():
                if subtrie not in near:
                    near[subtrie] = near_subtries(subtrie, starts, depths, most_bits)
                members, others = values[own == subtrie], near[subtrie]
                pairs = np.minimum(others, subtrie) * len(starts) + np.maximum(others, subtrie)
                columns = np.repeat(pairs, len(members)), np.full(len(pairs) * len(members), subtrie), np.tile(members, len(pairs))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pair", "subtrie", "fingerprint"])

    def join(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, sides = values[order], table["subtrie"].to_numpy()[order]
        first, last = divmod(table["pair"][0].as_py(), len(starts))
        both_there = sides.min() != sides.max() if len(sides) else False
        roots = walk_pairs(values, sides, most_bits) if both_there or first == last else np.arange(len(values))
        linked = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"a": values[linked].view(np.int64), "b": values[roots[linked]].view(np.int64)})

    placed = prints.select("fingerprint").mapInArrow(spread, "pair long, subtrie long, fingerprint long")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # else Spark merges them by their few bytes
    return placed.repartition(tasks, "pair").groupBy("pair").applyInArrow(join, "a long, b long")


def group_firsts(by_row: DataFrame, row: Column, most_bits: int) -> DataFrame:
    """Every distinct fingerprint with the smallest ``row`` in its group of near-duplicates: fingerprint, first."""
    prints = materialize(by_row.groupBy("fingerprint").agg(F.min(row).alias("least")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, most_bits))
    group = F.coalesce("component", "fingerprint").alias("component")
    grouped = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select("fingerprint", "least", group)
    firsts = grouped.groupBy("component").agg(F.min("least").alias("first"))
    return grouped.join(firsts, "component").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2, seed: int = 42) -> DataFrame:
    """Every row with its group of near-duplicates: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that a chain of links reaches, the row's own included.  Texts
    without words share the fingerprint zero and are linked like any other.  Rows with a null doc_id
    belong to groups but never name one.  An empty table gives no rows.
    """
    by_row = materialize(fingerprints(docs, shingle_words, seed), "fingerprints")
    names = group_firsts(by_row, F.col("doc_id"), most_bits).withColumnRenamed("first", "component_id")
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return by_row.join(names, "fingerprint").select("doc_id", hex_digits, "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest doc_id; null comes last.

    Rows are told apart by doc_id and a hash of the text, which also decides between rows that share a
    doc_id.  Of rows that are equal in both, any one stays.
    """
    by_row = materialize(fingerprints(docs, shingle_words, seed, F.xxhash64("text").alias("text_key")), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("is_last"), "doc_id", "text_key")
    rows = by_row.join(group_firsts(by_row, row, most_bits), "fingerprint")
    rows = rows.groupBy("doc_id", "text_key", row.eqNullSafe(F.col("first")).alias("stays")).count()
    changed = materialize(rows.where("NOT stays OR count > 1"), "near-duplicate-rows")

    def same_row(other: DataFrame) -> Column:
        return docs["doc_id"].cast("long").eqNullSafe(other["doc_id"]) & (F.xxhash64(docs["text"]) == other["text_key"])

    kept, repeated = docs.join(changed, same_row(changed), "left_anti"), changed.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same_row(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


ship_by_value(__name__)
