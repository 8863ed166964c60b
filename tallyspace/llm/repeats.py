"""Remove passages that repeat across documents.

A passage counts as repeated from ``min_words`` words on.  Short windows come first: of all those inside a
full window only the one with the smallest hash is looked at, which equal windows choose alike.  Only
where such a short window occurs in several documents are windows extended to twice that length, and so
on up to full windows; those that repeat decide.  Longer windows need no level of their own, since every
repeated longer passage consists of repeated windows of ``min_words`` words.

Whole documents that repeat word for word are settled by one digest and take no part in the windows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.functions.shipping import ship_by_value
from tallyspace.session import materialize

BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xC2B2AE3D27D4EB4F
BYTES_AT_ONCE = 2_000_000
#: Windows of the first level have more than half as many words, and at most as many.
SHORT_WORDS = 25
#: A key with more than one in so many rows is common; there are fewer of them than this.
COMMON_SHARE = 10_000
WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """64-bit hashes of the words of each text; a word that occurs often is hashed once for many texts."""
    import xxhash

    size = max(1, len(texts) * BYTES_AT_ONCE // max(1, texts.nbytes))
    for part in (texts.slice(at, size) for at in range(0, len(texts), size)):
        trimmed = pc.ascii_trim_whitespace(part.fill_null(""))
        words = pc.ascii_split_whitespace(trimmed)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))[coded.indices.to_numpy()]
        ends = np.r_[0, np.cumsum(words.value_lengths().to_numpy(), dtype=np.int64)]
        empty = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
        for start, end, nothing in zip(ends.tolist(), ends[1:].tolist(), empty.tolist()):
            yield hashes[start : start if nothing else end]
        pa.default_memory_pool().release_unused()


def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)], dtype=np.uint64)


def window_hashes(words: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """A hash of every run of ``length`` words that depends on nothing but those words."""
    sums = np.r_[np.uint64(0), np.cumsum(words * powers(base, len(words))[:-1], dtype=np.uint64)]
    hashes = (sums[length:] - sums[:-length]) * powers(pow(base, -1, 2**64), len(words))[: len(words) - length + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def level_lengths(min_words: int) -> list[int]:
    """Window lengths from the first level to the last, each at most twice the one before."""
    lengths = [min_words]
    while lengths[0] > SHORT_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def chosen_parts(words: np.ndarray, length: int, min_words: int) -> np.ndarray:
    """For every window of ``min_words`` words, the smallest hash among the windows of ``length`` words inside it."""
    least, covered, wanted = window_hashes(words, length), 1, min_words - length + 1
    while covered < wanted:  # minima over runs that grow to twice their length or to what is wanted
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def with_key(docs: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text; the two ids tell rows apart unless they are equal in both."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def summarize(docs: DataFrame, length: int, min_words: int) -> DataFrame:
    """n_words, digest of the word sequence, and the distinct chosen windows of ``length`` words of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, parts = [], [], []
            for text, words in zip(batch["text"], word_hashes(batch["text"])):
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join((text.as_py() or "").encode("utf-8").split())).hexdigest())
                parts.append(np.unique(chosen_parts(words, length, min_words)).view(np.int64) if len(words) >= min_words else [])
            arrays = batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(digests), pa.array(parts, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*arrays], names=["doc_id", "text_key", "n_words", "digest", "parts"])

    return with_key(docs).mapInArrow(run, "doc_id long, text_key long, n_words long, digest string, parts array<long>")


def surviving(words: np.ndarray, parts: pa.Scalar, length: int, min_words: int) -> np.ndarray:
    """Starts of the full windows whose chosen window of ``length`` words is among ``parts``."""
    return np.flatnonzero(np.isin(chosen_parts(words, length, min_words), np.array(parts.as_py(), np.int64).view(np.uint64)))


def extend(docs: DataFrame, length: int, longer: int, min_words: int) -> DataFrame:
    """Row and ``part``: the distinct chosen windows of ``longer`` words where those of ``length`` words are in ``parts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, parts, words in zip(*(batch[c] for c in ("doc_id", "text_key", "parts")), word_hashes(batch["text"])):
                found = np.unique(chosen_parts(words, longer, min_words)[surviving(words, parts, length, min_words)]).view(np.int64)
                ids = (np.full(len(found), i.as_py(), np.int64) for i in (doc_id, key))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*ids, found)], names=["doc_id", "text_key", "part"])

    return docs.select("doc_id", "text_key", "text", "parts").mapInArrow(run, "doc_id long, text_key long, part long")


def windows(docs: DataFrame, length: int, min_words: int) -> DataFrame:
    """Two hashes, row and first word of each full window whose chosen window of ``length`` words is in ``parts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, parts, words in zip(*(batch[c] for c in ("doc_id", "text_key", "parts")), word_hashes(batch["text"])):
                at = surviving(words, parts, length, min_words)
                ids = (np.full(len(at), i.as_py(), np.int64) for i in (doc_id, key))
                hashes = (window_hashes(words, min_words, base)[at].view(np.int64) for base in (BASE, OTHER_BASE))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*hashes, *ids, at.astype(np.int32))], names=["hash", "hash_2", "doc_id", "text_key", "at"])

    return docs.select("doc_id", "text_key", "text", "parts").mapInArrow(run, "hash long, hash_2 long, doc_id long, text_key long, at int")


def without_windows(text: str, starts: np.ndarray, min_words: int) -> tuple[int, str, str]:
    """Number of words in the windows at ``starts``, and the text without them, with a digest of its words."""
    words = WORD_AND_SPACE.findall(text.encode("utf-8").lstrip())
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + min_words, -1)
    covered = np.cumsum(edges[:-1]) > 0
    kept = b"".join(word for word, gone in zip(words, covered.tolist()) if not gone)
    return int(covered.sum()), kept.decode("utf-8"), hashlib.sha256(b" ".join(kept.split())).hexdigest()


def remove_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """n_removed, kept text and its digest for rows with the ``starts`` of their repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                without_windows(text.as_py(), np.array(starts.as_py(), np.int64), min_words)
                for text, starts in zip(batch["text"], batch["starts"])
            ]
            if rows:
                removed, kept, digests = map(pa.array, zip(*rows))
                columns = batch["doc_id"], batch["text_key"], removed, kept, digests
                yield pa.RecordBatch.from_arrays([*columns], names=["doc_id", "text_key", "n_removed", "kept_text", "kept_digest"])

    return docs.select("doc_id", "text_key", "text", "starts").mapInArrow(
        run, "doc_id long, text_key long, n_removed long, kept_text string, kept_digest string"
    )


def with_first(rows: DataFrame, *key: str, how: str = "inner") -> DataFrame:
    """``rows`` whose key occurs under more than one doc_id, with the smallest one as ``first``.

    With ``how="left"`` the others stay, too, and have no ``first``.  One key may be in very many rows.  Such keys are few,
    so they are broadcast, and only rows with other keys are shuffled.
    """
    found = rows.groupBy(*key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
    found = materialize(found.where("first < last").drop("last"), "repeated-keys")
    most = (found.agg(F.sum("rows")).first()[0] or 0) // COMMON_SHARE
    common, others = F.broadcast(found.where(F.col("rows") > most).drop("rows")), found.where(F.col("rows") <= most).drop("rows")
    key = list(key)
    return rows.join(common, key).unionByName(rows.join(common, key, "left_anti").join(others, key, how))


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """What to remove from every row: doc_id, text_key, n_words, n_removed, kept_text, kept_digest.

    A word goes if a window of ``min_words`` words around it also starts in a document with a smaller
    doc_id.  ``kept_text`` is null where nothing goes, and else the text without those words, with the
    spacing of the others.  ``kept_digest`` is the SHA-256 of the kept words joined by one space.  Words
    end at ASCII white space; null texts have none.  Rows with a null doc_id lose nothing.  Equal rows
    keep equal texts, and rows that share a doc_id take nothing from each other.
    """
    row = ["doc_id", "text_key"]
    length, *longer = level_lengths(min_words)
    rows = materialize(summarize(docs, length, min_words), "document-words")
    long, short = rows.where(F.col("n_words") >= min_words), rows.where(F.col("n_words") < min_words)
    rows = with_first(long, "digest", how="left").unionByName(short.withColumn("first", F.lit(None).cast("long")))
    rows = rows.withColumn("is_copy", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)))

    parts = rows.where(~F.col("is_copy") & F.col("doc_id").isNotNull()).select(*row, F.explode("parts").alias("part"))
    texts = with_key(docs).where(F.length("text") >= 2 * min_words - 1)
    while True:
        candidates = with_first(parts, "part").groupBy(*row).agg(F.collect_set("part").alias("parts"))
        texts = materialize(texts.join(candidates, row), "repeat-texts")
        if len(longer) < 2:
            break
        parts = materialize(extend(texts, length, longer[0], min_words), "repeat-parts")
        length, *longer = longer
        texts = texts.drop("parts")
    found = materialize(windows(texts, length, min_words), "repeat-windows")
    starts = with_first(found, "hash", "hash_2").where("doc_id > first").groupBy(*row).agg(F.collect_set("at").alias("starts"))
    removed = remove_windows(texts.dropDuplicates(row).join(starts, row), min_words)

    is_copy, nothing = F.col("is_copy"), hashlib.sha256(b"").hexdigest()
    return rows.join(removed, row, "left").select(
        *row,
        "n_words",
        F.when(is_copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(is_copy, "").otherwise(F.col("kept_text")).alias("kept_text"),
        F.when(is_copy, nothing).otherwise(F.coalesce("kept_digest", "digest")).alias("kept_digest"),
    )


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without repeated passages; rows that consist of them alone go.  Columns stay as they are."""
    changed = find_repeats(docs, min_words).where("n_removed > 0").distinct()
    changed = changed.select(F.struct("doc_id", "text_key").alias("changed_row"), "kept_text", (F.col("n_removed") < F.col("n_words")).alias("stays"))
    row = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("this_row"))
    joined = row.join(changed, F.col("this_row") == F.col("changed_row"), "left").where(F.coalesce("stays", F.lit(True)))
    return joined.select(*(F.coalesce("kept_text", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


ship_by_value(__name__)
