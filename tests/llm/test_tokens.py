"""Token ids, token files, packing and word-piece counts against plain versions."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyspace.llm import packing, token_counts, token_files
from tallyspace.llm.token_ids import TextEncoder, read_tokenizer

VOCABULARIES = [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)]


def plain_ids(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize(("name", "plain"), VOCABULARIES)
def test_encoder_equals_the_tokenizer(name, plain, odd_texts):
    got = [ids.tolist() for ids in TextEncoder(read_tokenizer(name), plain).encode(pa.array(odd_texts))]
    assert got == plain_ids(name, odd_texts)


@pytest.mark.parametrize(("name", "plain"), VOCABULARIES)
@settings(deadline=None, max_examples=100)
@given(st.lists(st.text(alphabet="aB é\n\t .,'st1 　Σİ́!|", max_size=30), min_size=1, max_size=5))
def test_encoder_equals_the_tokenizer_on_any_text(name, plain, texts):
    got = [ids.tolist() for ids in TextEncoder(read_tokenizer(name), plain).encode(pa.array(texts))]
    assert got == plain_ids(name, texts)


class Memory(io.BytesIO):
    def close(self):
        pass


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 50), max_size=700), max_size=8), st.integers(0, 4000))
def test_token_file_round_trip(docs, start):
    memory = Memory()
    writer = token_files.TokenFileWriter(memory)
    for i, ids in enumerate(docs):
        writer.add(i, np.array(ids, "<u4").tobytes())
    assert writer.close() == sum(map(len, docs))
    file = token_files.TokenFile(pa.BufferReader(memory.getvalue()))
    assert [(i, [x for p in parts for x in p.tolist()]) for i, _, parts in file.documents()] == list(enumerate(docs))
    everything = [x for ids in docs for x in ids]
    assert file.ids(min(start, len(everything)), len(everything)).tolist() == everything[start:]


def test_incomplete_token_file_is_rejected():
    with pytest.raises(ValueError):
        token_files.TokenFile(pa.BufferReader(b"x" * 100))


def test_token_files_of_documents(odd_docs, odd_texts, scratch):
    files = token_files.write_token_files(odd_docs, read_tokenizer("byte_bpe_50k.json"), f"{scratch}/ids")
    got = sorted(tuple(r) for r in token_files.read_token_files(files).collect())
    start, expected = 0, []
    for i, ids in enumerate(plain_ids("byte_bpe_50k.json", odd_texts)):
        ids = np.array([*ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == expected


def test_no_documents_give_no_token_files(no_docs, scratch):
    files = token_files.write_token_files(no_docs, read_tokenizer("byte_bpe_50k.json"), f"{scratch}/none")
    assert token_files.read_token_files(files).count() == 0


def test_packing_keeps_all_pieces_and_fits(odd_docs, odd_texts):
    capacity = 512
    pieces = packing.cut_into_pieces(odd_docs, read_tokenizer("word_bpe_49k.json"), capacity)
    got = packing.pack(pieces, capacity).toPandas()
    expected = []
    for i, ids in enumerate(plain_ids("word_bpe_49k.json", odd_texts)):
        ids = np.array([*ids, 1], "<u4")
        expected += [(i, k, a, len(ids[a : a + capacity]), zlib.crc32(ids[a : a + capacity])) for k, a in enumerate(range(0, len(ids), capacity))]
    assert sorted(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected
    by_place = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert by_place.sum().max() <= capacity
    assert (by_place.cumsum() - got.length == got.offset).all()
    assert got.sequence_id.nunique() <= -(-got.length.sum() // capacity) + 1


def test_packing_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_PARTITION", 40)
    pieces = spark.range(1000).selectExpr("id AS doc_id", "1 + (id * id * 7919) % 700 AS length", "'x' AS offset", "id AS fill")
    got = packing.pack(pieces, 1000).toPandas()
    assert sorted(got.doc_id) == list(range(1000)) and got.groupby("sequence_id").length.sum().max() <= 1000
    assert got.sequence_id.nunique() <= 1.05 * got.length.sum() / 1000  # partitions this small leave some room


def test_packing_nothing(no_docs):
    assert packing.pack(packing.cut_into_pieces(no_docs, read_tokenizer("word_bpe_49k.json"))).count() == 0


def greedy_count(word: str, pieces: set) -> int:
    rest, count = token_counts.WORD_START + word, 0
    while rest:
        length = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), 0)
        count += 1 if length else len(rest[0].encode())
        rest = rest[length or 1 :]
    return count


@settings(deadline=None, max_examples=300)
@given(st.sets(st.text(alphabet="▁abé", min_size=1, max_size=5), max_size=12), st.text(alphabet="abé喝", max_size=15))
def test_piece_counter_equals_greedy_matching(pieces, word):
    assert token_counts.PieceCounter(pieces).count(word) == greedy_count(word, pieces)


def test_long_text_without_spaces_counts_every_character(spark):
    texts = ["喝咖啡" * 2000, "喝" + "river" * 1000 + "啡"]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = token_counts.count_tokens(docs, token_counts.read_pieces("piece_bpe_32k.model")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: len(model.encode(t)) for i, t in enumerate(texts)}


def test_token_counts_of_documents(odd_docs, odd_texts, no_docs):
    pieces = token_counts.read_pieces("piece_bpe_32k.model")
    known = set(pieces)
    got = sorted(tuple(r) for r in token_counts.count_tokens(odd_docs, pieces).collect())
    words = [[w.decode() for w in (t or "").encode().split()] for t in odd_texts]
    short = [i for i, own in enumerate(words) if all(len(w) < 100 for w in own)]
    assert [got[i] for i in short] == [(i, len(words[i]), sum(greedy_count(w, known) for w in words[i])) for i in short]
    assert token_counts.count_tokens(no_docs, pieces).count() == 0
