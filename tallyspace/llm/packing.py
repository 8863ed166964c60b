"""Pack documents into as few fixed-length token sequences as possible.

Documents are cut into pieces only where they are longer than a sequence.  Pieces
are then packed in rounds: every partition packs its own pieces best-fit, longest
first; bins that are as good as full are done, and the others go on as single items
into fewer partitions for another round.  Only lengths and ids take part in the
packing, never texts, and a partition holds at most about ``ITEMS_PER_PARTITION`` items.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspace.functions.shipping import ship_by_value
from tallyspace.llm.token_ids import TextEncoder
from tallyspace.session import materialize

ITEMS_PER_PARTITION = 50_000


def cut_into_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1, ignores_space_and_case: bool = True
) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids and then ``end_id``, so a null or empty text is one
    piece of one token.  Only documents longer than ``capacity`` are cut, into full
    pieces and a rest.  ``ids_crc32`` is taken over little-endian unsigned 32-bit ids.
    Repeated rows are packed as often as they occur.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, ignores_space_and_case)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids = ids.tobytes() + end
                for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def packed_length(text: str, tokenizer_json: str, ignores_space_and_case: bool = True) -> Column:
    """Places that the whole text in column ``text`` takes up in sequences: its token ids and the end id."""

    @F.arrow_udf(T.LongType())
    def length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer_json, ignores_space_and_case)
        for texts in batches:
            yield pa.array([len(ids) + 1 for ids in encoder.encode(texts)], pa.int64())

    return length(text)


def best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """The bin of each item, taken in the given order: the fullest bin with room, else a new one."""
    bins_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r more
    bins = 0
    chosen = np.empty(len(lengths), dtype=np.int64)
    for i, length in enumerate(lengths):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = bins_by_room[room].pop()
            if not bins_by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, bins
            bins += 1
        chosen[i] = at
        bins_by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return chosen


def _pack_partition(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        fill = table["fill"].to_numpy()
        order = np.argsort(-fill, kind="stable")
        bins = best_fit(fill[order].tolist(), capacity)
        by_bin = np.argsort(bins, kind="stable")
        members = table["members"].take(pa.array(order[by_bin])).combine_chunks()
        counts = np.bincount(bins[by_bin], weights=np.asarray(members.value_lengths())).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.bincount(bins, weights=fill[order]).astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), members.flatten()),
            ],
            names=["fill", "members"],
        )

    return run


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per member of each bin, with its bin and its place there."""
    for batch in batches:
        members, counts = batch["members"].flatten(), np.asarray(batch["members"].value_lengths())
        lengths = members.field("length").to_numpy().astype(np.int64)
        before = np.cumsum(lengths) - lengths
        firsts = np.cumsum(counts) - counts
        offsets = before - np.repeat(before[firsts] if len(before) else before, counts)
        yield pa.RecordBatch.from_arrays(
            [*members.flatten(), pa.array(np.repeat(batch["sequence_id"].to_numpy(), counts)), pa.array(offsets)],
            names=[*(field.name for field in members.type), "sequence_id", "offset"],
        )


def pack(pieces: DataFrame, capacity: int = 4096, slack: int = 8) -> DataFrame:
    """Every row of ``pieces`` with its sequence and its place there: sequence_id, offset.

    ``pieces`` has a column ``length`` (1 to ``capacity``) and any others; columns that have
    the two new names are replaced.  A sequence with at most ``slack`` free places is done;
    the rest is packed again until one partition holds it or a round saves less than one
    bin in a thousand.  An empty table gives no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")  # else each use would tokenize anew
    bins = pieces.select(F.col("length").cast("long").alias("fill"), F.array(F.struct("*")).alias("members"))
    done = []
    left = pieces.count()
    while True:
        partitions = max(1, math.ceil(left / ITEMS_PER_PARTITION))
        bins = materialize(bins.repartition(partitions).mapInArrow(_pack_partition(capacity), bins.schema), "packed-bins")
        is_full = F.col("fill") >= capacity - slack
        done.append(bins.where(is_full))
        bins = bins.where(~is_full)
        before, left = left, bins.count()
        if partitions == 1 or left > 0.999 * before:
            break
    packed = bins
    for part in done:
        packed = packed.unionByName(part)
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "members").mapInArrow(_lay_out, schema)


ship_by_value(__name__)
