"""Number of word pieces per document, without building the pieces.

A word is cut greedily: the longest piece of the vocabulary first, then the longest one in what is left.
The vocabulary is a trie.  Where a word can go no further, a failure link leads to the node for what
remains after the pieces found so far, and the number of those pieces is stored with the link.  So each
character is looked at once, however long the word.

Where no piece fits, one character counts as its UTF-8 bytes, each a piece of its own in such
vocabularies, and the matching goes on after it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.functions.shipping import ship_by_value

WORD_START = "▁"
KEPT_WORDS = 1_000_000
BYTES_AT_ONCE = 8_000_000


def read_pieces(name: str, folder: str | None = None) -> list[str]:
    """The text pieces of a sentencepiece model; pieces that begin a word begin with ``WORD_START``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(test(i) for test in special)]


class PieceCounter:
    """Counts the pieces of a word; where no piece fits, one character counts as its UTF-8 bytes."""

    def __init__(self, pieces: Iterable[str]):
        pieces = set(pieces) - {""}
        self.next: dict[tuple[int, str], int] = {}
        is_piece, above = [False], [(0, "")]
        for piece in sorted(pieces):
            node = 0
            for letter in piece:
                child = self.next.get((node, letter))
                if child is None:
                    child = self.next[node, letter] = len(is_piece)
                    is_piece.append(False)
                    above.append((node, letter))
                node = child
            is_piece[node] = True
        self.link = [0] * len(is_piece)
        self.popped = [0] * len(is_piece)
        depth = [0] * len(is_piece)
        for node in range(1, len(is_piece)):
            depth[node] = depth[above[node][0]] + 1
        for node in sorted(range(1, len(is_piece)), key=depth.__getitem__):
            if is_piece[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            parent, letter = above[node]
            if parent:
                self.link[node], self.popped[node] = self.step(self.link[parent], self.popped[parent], letter)
            else:
                self.popped[node] = len(letter.encode("utf-8"))

    def step(self, node: int, count: int, letter: str) -> tuple[int, int]:
        """Follow failure links from ``node`` until ``letter`` fits; if it never does, count its bytes at the root."""
        while (node, letter) not in self.next:
            if not node:
                return 0, count + len(letter.encode("utf-8"))
            count += self.popped[node]
            node = self.link[node]
        return self.next[node, letter], count

    def count(self, word: str) -> int:
        node, count = 0, 0
        for letter in WORD_START + word:
            node, count = self.step(node, count, letter)
        while node:
            count += self.popped[node]
            node = self.link[node]
        return count


class WordCounts(dict):
    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        value = self[word] = self.counter.count(word)
        return value


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Words and word pieces of every whole text: doc_id, n_words, n_tokens.

    Words end at ASCII white space; null and empty texts have none.  The automaton has a fixed size, that of
    the vocabulary, and goes to every task.
    """
    counter = PieceCounter(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCounts(counter)
        for batch in batches:
            size = max(1, len(batch) * BYTES_AT_ONCE // max(1, batch.nbytes))
            for part in (batch.slice(at, size) for at in range(0, len(batch), size)):
                if len(known) > KEPT_WORDS:
                    known.clear()
                words = pc.ascii_split_whitespace(part["text"].fill_null(""))
                coded = words.flatten().dictionary_encode()
                counts = np.array([known[w] if w else 0 for w in coded.dictionary.to_pylist()], np.int64)
                counts = counts[coded.indices.to_numpy()]
                is_word = np.asarray(pc.binary_length(words.flatten())) > 0
                ends = np.r_[0, np.cumsum(words.value_lengths().to_numpy(), dtype=np.int64)]
                n_words, n_tokens = (np.diff(np.r_[0, np.cumsum(x, dtype=np.int64)][ends]) for x in (is_word, counts))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n_words), pa.array(n_tokens)], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


ship_by_value(__name__)
