"""Token-id files in a compact binary format, and their readers.

One file holds the ids of consecutive documents.  Ids are stored in blocks of
``BLOCK`` values by patched frame of reference: the block's smallest id is taken off,
the rest is packed at a width that fits all but a few percent of the values, and the
few that are wider go to an exception list.  Everything is little-endian:

=============  =======================================================================
part           content
=============  =======================================================================
head           8 bytes, ``TOKPFOR1``
blocks         ``BLOCK_HEAD``; packed low bits; positions (u16) and high bits (u32) of exceptions
block starts   u64 byte position of each block, so that a reader can start at any id
documents      i64 doc_id, then u64 number of ids of every document
tail           u64 counts of ids, blocks and documents, then the head again
=============  =======================================================================

Files are written through ``pyarrow.fs``, so the folder may be on any shared store that it
knows.  A task writes a file under a name of its own and reports it in its output; only
files that a successful task has reported are read, so repeated or lost tasks do no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.functions.shipping import ship_by_value
from tallyspace.llm.token_ids import TextEncoder

MAGIC = b"TOKPFOR1"
BLOCK = 1024
BLOCK_HEAD = np.dtype([("least", "<u4"), ("values", "<u2"), ("exceptions", "<u2"), ("width", "<u4")])
BLOCKS_AT_ONCE = 512
FITTING_SHARE = 0.95


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64k values below 2**width as rows of k * width 64-bit words."""
    lanes = values.reshape(len(values), -1, 64).astype(np.uint64)
    words = np.zeros((*lanes.shape[:2], width), dtype="<u8")
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        words[:, :, word] |= lanes[:, :, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, :, word + 1] |= lanes[:, :, i] >> np.uint64(64 - shift)
    return words.reshape(len(values), -1)


def unpack_bits(words: np.ndarray, width: int, size: int = BLOCK) -> np.ndarray:
    """The inverse of :func:`pack_bits`."""
    values = np.zeros((len(words), size // 64, 64), dtype=np.uint64)
    words = words.reshape(len(words), size // 64, width)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        values[:, :, i] = words[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, :, i] |= words[:, :, word + 1] << np.uint64(64 - shift)
    return (values & mask).reshape(len(words), size)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """``ids`` as encoded blocks of ``BLOCK`` ids each; the last block may hold fewer."""
    count = -(-len(ids) // BLOCK)
    sizes = np.full(count, BLOCK)
    sizes[-1:] = len(ids) - BLOCK * (count - 1)
    rows = np.pad(ids, (0, count * BLOCK - len(ids)), mode="edge").reshape(count, BLOCK)
    least = rows.min(axis=1)
    rows = (rows - least[:, None]).astype(np.uint32)
    fitting = np.partition(rows, int(FITTING_SHARE * BLOCK), axis=1)[:, int(FITTING_SHARE * BLOCK)]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
    high = rows >> widths[:, None].astype(np.uint64)
    blocks = [b""] * count
    for width in np.unique(widths).tolist():
        of_width = np.flatnonzero(widths == width)
        packed = pack_bits(rows[of_width] & np.uint32((1 << width) - 1), width)
        for i, words in zip(of_width.tolist(), packed):
            at = np.flatnonzero(high[i])
            head = np.array([(least[i], sizes[i], len(at), width)], dtype=BLOCK_HEAD)
            blocks[i] = b"".join((head.tobytes(), words.tobytes(), at.astype("<u2").tobytes(), high[i][at].astype("<u4").tobytes()))
    return blocks


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks at ``starts`` in ``data``."""
    heads = np.concatenate([np.frombuffer(data, BLOCK_HEAD, 1, s) for s in starts.tolist()])
    rows = np.empty((len(starts), BLOCK), dtype="<u4")
    for width in np.unique(heads["width"]).tolist():
        of_width = np.flatnonzero(heads["width"] == width)
        size = BLOCK * width // 64
        words = np.stack([np.frombuffer(data, "<u8", size, s + BLOCK_HEAD.itemsize) for s in starts[of_width].tolist()])
        rows[of_width] = unpack_bits(words, width)
    for i in np.flatnonzero(heads["exceptions"]).tolist():
        head = heads[i]
        at = int(starts[i]) + BLOCK_HEAD.itemsize + BLOCK * int(head["width"]) // 8
        places = np.frombuffer(data, "<u2", head["exceptions"], at)
        rows[i, places] |= np.frombuffer(data, "<u4", head["exceptions"], at + places.nbytes) << np.uint32(head["width"])
    rows += heads["least"][:, None]
    return rows.ravel()[: BLOCK * (len(starts) - 1) + int(heads["values"][-1])] if len(starts) else rows.ravel()


class TokenFileWriter:
    """Appends documents' ids to one file, a few hundred blocks at a time."""

    def __init__(self, stream):
        self.stream, self.at = stream, len(MAGIC)
        self.starts, self.doc_ids, self.lengths = [], [], []
        self.waiting, self.size = [], 0
        stream.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= 4 * BLOCK * BLOCKS_AT_ONCE:
            self._write(whole_blocks=True)

    def _write(self, whole_blocks: bool) -> None:
        data = b"".join(self.waiting)
        end = len(data) // (4 * BLOCK) * 4 * BLOCK if whole_blocks else len(data)
        self.waiting, self.size = [data[end:]], len(data) - end
        for block in encode_blocks(np.frombuffer(data[:end], "<u4")) if end else []:
            self.starts.append(self.at)
            self.stream.write(block)
            self.at += len(block)

    def close(self) -> int:
        """Write what is left and the indexes; returns the number of ids."""
        self._write(whole_blocks=False)
        total = sum(self.lengths)
        self.stream.write(np.array(self.starts, "<u8").tobytes())
        self.stream.write(np.array(self.doc_ids, "<i8").tobytes() + np.array(self.lengths, "<u8").tobytes())
        self.stream.write(np.array([total, len(self.starts), len(self.doc_ids)], "<u8").tobytes() + MAGIC)
        self.stream.close()
        return total


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, file):
        self.file = file
        tail = 24 + len(MAGIC)
        end = file.size() - tail
        data = file.read_at(tail, end)
        if data[24:] != MAGIC:
            raise ValueError("not a complete token file")
        self.total, blocks, docs = np.frombuffer(data, "<u8", 3).tolist()
        index = file.read_at(8 * blocks + 16 * docs, end - 8 * blocks - 16 * docs)
        self.starts = np.r_[np.frombuffer(index, "<u8", blocks), end - len(index)].astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", docs, 8 * blocks)
        self.lengths = np.frombuffer(index, "<u8", docs, 8 * (blocks + docs)).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted within the file; reads only their blocks."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        low, high = self.starts[first], self.starts[last]
        decoded = decode_blocks(self.file.read_at(int(high - low), int(low)), self.starts[first:last] - low)
        return decoded[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int, int, list[np.ndarray]]]:
        """(doc_id, start, ids in parts) of every document, decoding each block about once."""
        at, low, window = 0, 0, np.zeros(0, "<u4")
        for doc_id, length in zip(self.doc_ids.tolist(), self.lengths.tolist()):
            parts, left = [], length
            while left:
                if at + left > low + len(window) and at >= low + len(window):
                    low = at
                    window = self.ids(low, min(self.total, (low // BLOCK + BLOCKS_AT_ONCE) * BLOCK))
                parts.append(window[at - low : at - low + left])
                at += len(parts[-1])
                left -= len(parts[-1])
            yield doc_id, at - length, parts


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending doc_id order.

    Returns the files in that order, as a stored table: path, first_doc_id, n_ids, start (the ids
    in all earlier files).  A null or empty text has the end id only.  Rows that share a doc_id
    stand next to each other, ordered by text; null doc_ids are not allowed.  No documents, no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = TextEncoder(tokenizer_json), None, ""
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                if writer is None:
                    path = f"{folder}/ids-{uuid.uuid4().hex}.tok"
                    store, place = fs.FileSystem.from_uri(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    writer = TokenFileWriter(store.open_output_stream(place))
                writer.add(doc_id, ids.tobytes() + end)
        if writer is not None:
            total = writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc_id": writer.doc_ids[:1], "n_ids": [total]})

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "path string, first_doc_id long, n_ids long").write.parquet(f"{folder}/written")
    earlier = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/written")
    files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    ``ids_crc32`` is the unsigned CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, place = fs.FileSystem.from_uri(file["path"])
                rows = []
                with store.open_input_file(place) as stream:
                    for doc_id, start, parts in TokenFile(stream).documents():
                        crc = 0
                        for part in parts:
                            crc = zlib.crc32(part, crc)
                        rows.append((doc_id, file["start"] + start, sum(map(len, parts)), crc))
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


ship_by_value(__name__)
