"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tallyspace.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list, items: list, k: int) -> list:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, all_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    wanted: dict = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, own in wanted.items():
        scored = []
        for doc_id, c in counts:
            length = 10 + 90 * c.total() * n_docs // all_terms if all_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in own if c[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize(("index_bytes", "at_once"), [(20_000_000, 1_000_000), (300, 50)])
def test_ranking_equals_scoring_all_pairs(spark, odd_docs, odd_texts, monkeypatch, index_bytes, at_once):
    monkeypatch.setattr(ranking, "INDEX_BYTES", index_bytes)  # small: several blocks of items
    monkeypatch.setattr(ranking, "SCORES_AT_ONCE", at_once)
    monkeypatch.setattr(ranking, "BYTES_AT_ONCE", 100)
    items = [(1, "River, STONE river"), (2, "garçon über Über"), (3, None), (4, "no such words"), (5, "日本語 x"), (5, "walks one"), (None, "light"), (7, "the a 12")]
    items += [(100 + i, text) for i, text in enumerate(odd_texts) if text and len(text) < 1000]
    docs = [*enumerate(odd_texts), (None, "river stone"), (50, "river stone"), (50, "river stone"), (51, "river stone")]
    table = odd_docs.select("text", "doc_id", "length").union(spark.createDataFrame([(t, i, 0) for i, t in docs[len(odd_texts) :]], "text string, doc_id long, length int"))
    got = ranking.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(docs, items, 4), key=str)


def test_nothing_to_rank(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert ranking.rank_documents(no_docs, items).count() == 0
    assert ranking.rank_documents(odd_docs, items.limit(0)).count() == 0
