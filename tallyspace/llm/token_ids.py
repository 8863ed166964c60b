"""Fast, exact token ids of whole texts through the ``tokenizers`` library.

A byte-pair tokenizer never merges across white space, so a text's ids are the
ids of its words in order.  Words repeat a lot: each worker encodes a word once and
looks it up afterwards, which takes a fraction of the time of encoding every text.
"""

from __future__ import annotations

import os
import re
import string
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyspace.functions.shipping import ship_by_value

CHUNKS = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: Texts in which cutting before every space or line feed could cut a token.
SPACE_RUN = r"[\s\v\p{Z}\x{85}][\s\v]|\x00"
#: Texts in which cutting before every run of ASCII white space could cut one, too.
MIXED_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t-\r]")
PUNCTUATION = string.punctuation.encode("ascii")
LONGEST_KEPT_WORD = 64
BYTES_AT_ONCE = 2_000_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file, a fixed few MB that each task gets along with its code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take the code points from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def starts_with_space(chunk: bytes) -> bool:
    return chunk.decode("utf-8", "ignore")[:1].isspace()


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit, as bytes) by word; a word that is asked for first is encoded then."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.normalizer = tokenizer.normalizer
        self.merge = tokenizer.model.tokenize
        self.letters = byte_letters()
        self.older: dict[bytes, bytes] = {}

    def age(self) -> None:
        """Forget the words that were not asked for since the last call."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, chunk: bytes) -> bytes:
        stem = chunk.rstrip(PUNCTUATION)
        if chunk in self.older:
            ids = self.older[chunk]
        elif len(stem) < len(chunk) and stem[-1:].isalpha():
            ids = self[stem] + self[chunk[len(stem) :]]
        elif len(chunk) > 1 and chunk[0] == 10 and not starts_with_space(chunk[1:5]):  # a line feed and a word
            ids = self[b"\n"] + self[chunk[1:]]
        else:
            ids = self.encode(chunk)
        if len(chunk) <= LONGEST_KEPT_WORD:
            self[chunk] = ids
        return ids

    def encode(self, chunk: bytes) -> bytes:
        word = chunk
        if self.normalizer and not chunk.isalpha():
            word = self.normalizer.normalize_str(chunk.decode("utf-8")).strip().encode("utf-8")
        if word.removeprefix(b" ").decode("utf-8").isalpha():  # one run of letters is one unit of the vocabulary's merges
            ids = [token.id for token in self.merge(word.decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(chunk.decode("utf-8"), add_special_tokens=False).ids
        return array("I", ids).tobytes()


def words_of_worker(tokenizer_json: str) -> WordIds:
    """The words that earlier tasks of this Python worker have encoded with the same tokenizer."""
    kept = sys.__dict__.setdefault("_word_ids_of_worker", {})
    key = zlib.crc32(tokenizer_json.encode("utf-8"))
    if key not in kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        kept[key] = WordIds(tokenizer)
    return kept[key]


class TextEncoder:
    """Encodes whole texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``ignores_space_and_case`` is for vocabularies that drop white space and case.  The
    names of special tokens inside a text count as ordinary text.  Up to twice ``max_words``
    words are kept in memory; the rare ones are forgotten first.
    """

    def __init__(self, tokenizer_json: str, ignores_space_and_case: bool = False, max_words: int = 250_000):
        self.words = words_of_worker(tokenizer_json)
        self.plain = ignores_space_and_case
        self.max_words = max_words

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order, as unsigned 32-bit integers; none for null."""
        size = max(1, len(texts) * BYTES_AT_ONCE // max(1, texts.nbytes))
        for at in range(0, len(texts), size):
            yield from self._encode(texts.slice(at, size).fill_null(""))
            pa.default_memory_pool().release_unused()

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.words) > self.max_words:
            self.words.age()
        if self.plain:
            chunks = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        else:  # cut before every space and line feed
            chunks = pc.split_pattern(pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n"), "\0")
        words = chunks.flatten().dictionary_encode()
        ids = list(map(self.words.__getitem__, words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
        by_word = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        taken = by_word.take(words.indices)
        ends = np.r_[0, np.cumsum(taken.value_lengths().to_numpy(), dtype=np.int64)]
        ends = ends[np.r_[0, np.cumsum(chunks.value_lengths().to_numpy(), dtype=np.int64)]]
        flat = taken.flatten().to_numpy()
        out = [flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        if not self.plain:
            for i in np.flatnonzero(pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)).tolist():
                chunks = CHUNKS.findall(texts[i].as_py().encode("utf-8"))
                out[i] = np.frombuffer(b"".join(map(self.words.__getitem__, chunks)), "<u4")
                if MIXED_SPACE.search(texts[i].as_py()):
                    out[i] = np.frombuffer(self.words.encode(texts[i].as_py().encode("utf-8")), "<u4")
        return out


ship_by_value(__name__)
