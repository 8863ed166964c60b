"""Rank documents for many short items by the words they share.

The search is turned around: the items are few, so their terms make up the index, which every task gets, and
the documents stream past it.  First each document is reduced to how often it holds the items' terms, and
these counts are stored.  Then every task scores them against the index and keeps a short list of the best
documents for each item; the lists are merged in the end.  Items that are too many for one index are done in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.functions.shipping import ship_by_value
from tallyspace.session import materialize

#: Bytes of item texts in one index.
INDEX_BYTES = 20_000_000
BYTES_AT_ONCE = 4_000_000
SCORES_AT_ONCE = 1_000_000
COUNTS = "doc_id long, n_terms long, term array<int>, count array<long>"

#: ASCII letters and digits and all bytes of other characters belong to terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a few MB of text at a time."""
    text = (text or "").encode("utf-8").translate(TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class ItemIndex:
    """For each term of the items, the items that hold it: ``items[first[t]:first[t + 1]]`` for term number t."""

    def __init__(self, rows: list):
        """``rows``: item_id and text; an item has the terms of all its rows, once each."""
        own: dict = {}
        for item_id, text in rows:
            own.setdefault(item_id, set()).update(*terms(text))
        self.item_ids = list(own)
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*own.values())))}
        pairs = sorted((self.numbers[term], i) for i, of_item in enumerate(own.values()) for term in of_item)
        self.items = np.array([i for _, i in pairs], np.int64)
        self.first = np.searchsorted([t for t, _ in pairs], np.arange(len(self.numbers) + 1))


def count_terms(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Every document with the number of its terms, and how often it holds those of the index."""
    numbers = index.numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, found, counts = [], [], []
            for text in batch["text"]:
                held: Counter = Counter()
                for part in terms(text.as_py()):
                    held.update(part)
                known = held.keys() & numbers.keys()
                totals.append(held.total())
                found.append([numbers[term] for term in known])
                counts.append([held[term] for term in known])
            columns = pa.array(totals, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_terms", "term", "count"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COUNTS)


def document_frequencies(counts: DataFrame, n_terms: int) -> np.ndarray:
    """For each term of the index, the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["term"].flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["term", "documents"])

    held = counts.select("term").mapInArrow(run, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    out = np.zeros(n_terms, np.int64)
    for r in held.toLocalIterator():
        out[r["term"]] = r["documents"]
    return out


def best_documents(counts: DataFrame, index: ItemIndex, weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for each item: item, doc_id, score."""
    items, first, n_items = index.items, index.first, len(index.item_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list] = [[] for _ in range(n_items)]
        least = np.ones(n_items, np.int64)  # a lower score can't enter the item's heap
        step = max(1, SCORES_AT_ONCE // n_items)
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            term, count = batch["term"].flatten().to_numpy(), batch["count"].flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.asarray(batch["term"].value_lengths()))
            length = np.array([10 + 90 * n * n_docs // all_terms for n in batch["n_terms"].to_pylist()])
            gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
            scores = np.zeros(batch.num_rows * n_items, np.int64)
            postings = first[term + 1] - first[term]
            ends = np.cumsum(postings)
            cuts = np.searchsorted(ends, np.arange(SCORES_AT_ONCE, ends[-1] if len(ends) else 0, SCORES_AT_ONCE))
            for part in np.split(np.arange(len(term)), np.unique(cuts)):
                n = postings[part]
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[term[part]], n)
                np.add.at(scores, np.repeat(row[part] * n_items, n) + items[place], np.repeat(gain[part], n))
            scores = scores.reshape(-1, n_items)
            doc_ids = batch["doc_id"].to_pylist()
            for at, item in zip(*(i.tolist() for i in np.nonzero(scores >= least))):
                doc_id = doc_ids[at]
                entry = int(scores[at, item]), -(2**63 if doc_id is None else doc_id), doc_id
                if len(heaps[item]) < k:
                    heapq.heappush(heaps[item], entry)
                else:
                    heapq.heappushpop(heaps[item], entry)
                if len(heaps[item]) == k:
                    least[item] = heaps[item][0][0]
        best = [(item, doc_id, score) for item, heap in enumerate(heaps) for score, _, doc_id in heap]
        columns = zip(*best) if best else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], names=["item", "doc_id", "score"])

    return counts.mapInArrow(run, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Terms are runs of letters, digits and non-ASCII
    characters; only A-Z are lower-cased.  Rare terms weigh more, and a term counts for less in a long document.
    Equal scores go by ascending doc_id, null last.  Every row of ``docs`` is a document of its own, also when it is
    repeated; rows of ``items`` that share an item_id are one item.  Null texts have no terms.  Items without a
    match have no rows, nor does an empty table.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // INDEX_BYTES)
    items = items.select(F.col("item_id").cast("long"), "text")
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        index = ItemIndex(own.collect())
        if not index.numbers:
            continue
        counts = materialize(count_terms(docs, index), "term-counts")
        n_docs, all_terms = counts.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            break
        held = document_frequencies(counts, len(index.numbers))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        best = best_documents(counts, index, weights, n_docs, all_terms, k)
        in_order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = materialize(best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k), "best-documents")
        names = spark.createDataFrame(list(enumerate(index.item_ids)), "item int, item_id long")
        ranked = ranked.union(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked


ship_by_value(__name__)
