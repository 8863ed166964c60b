"""Mixing, sharding, quality, fingerprints, near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspace.llm import jobs, minhash, mixing, quality, repeats, shards, simhash
from tallyspace.llm.components import connected_components

from .conftest import sentence

# mixing --------------------------------------------------------------------------


@settings(deadline=None)
@given(st.integers(0, 10**6), st.lists(st.tuples(st.floats(0, 9), st.integers(0, 10**5)), min_size=1, max_size=8))
def test_budget_goes_out_as_far_as_limits_allow(budget, children):
    weights, limits = zip(*children)
    shares = mixing.split_budget(budget, weights, limits)
    room = sum(limit for weight, limit in children if weight > 0)
    assert all(0 <= share <= limit for share, limit in zip(shares, limits))
    assert abs(sum(shares) - min(budget, room)) <= len(children)


def test_shortages_go_to_siblings_before_ancestors():
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    assert mixing.plan_leaves(leaves, 800, {}, 1) == {("a", "x"): 10, ("a", "y"): 390, ("b", "z"): 400}
    assert mixing.plan_leaves({**leaves, ("a", "y"): 50}, 800, {}, 1) == {("a", "x"): 10, ("a", "y"): 50, ("b", "z"): 740}


def test_budget_isnt_kept_for_leaves_without_weight():
    leaves = {("a", "x"): 1000, ("a", "y"): 10, ("b", "z"): 1000, ("c", "z"): 1000}
    weights = {("a", "x"): 0.0, ("c",): 0.0}
    assert mixing.plan_leaves(leaves, 1000, weights, 1) == {("a", "x"): 0, ("a", "y"): 10, ("b", "z"): 990, ("c", "z"): 0}


def test_domains_and_languages_reach_their_weights(spark, data_root):
    taken = jobs.mixed_documents(spark, f"{data_root}/sf0.1").toPandas()
    whole = taken.n_tokens.sum()
    for level, weights in (("domain", {"crawl": 0.3, "picked": 0.7}), ("lang", {"en": 5 / 11, "de": 2 / 11, "fr": 2 / 11, "es": 2 / 11})):
        for name, target in weights.items():
            assert abs(taken[taken[level] == name].n_tokens.sum() / whole / target - 1) < 0.03
    assert taken.epoch.max() <= 3
    leaves = taken.groupby(["domain", "lang", "source"]).agg({"n_tokens": "sum", "share": "first", "target": "first"})
    assert np.allclose(leaves.n_tokens / whole, leaves.share) and abs(leaves.target.sum() - 1) < 1e-9


def test_mixture_takes_seeded_prefixes(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('w ', CAST(id % 50 AS INT)) AS text", "IF(id % 3 = 0, 'a', 'b') AS lang", "9 AS epochs", "'n' AS level_0"
    )
    words = {"a": 0, "b": 0}
    for i in range(4000):
        words["a" if i % 3 == 0 else "b"] += i % 50
    weights = {("a",): 3.0, ("b",): 1.0}
    got = mixing.mix(docs, {"lang": F.col("lang")}, weights, mixing.word_count(F.col("text")), budget_ratio=1.0, max_epochs=4).toPandas()
    total = sum(words.values())
    for lang, share in (("a", 0.75), ("b", 0.25)):
        own = got[got.lang == lang]
        taken = sum(own.doc_id % 50)
        assert share * total - 1 <= taken < share * total + 50
        epochs = Counter(own.doc_id)
        assert max(epochs.values()) - min(epochs.get(i, 0) for i in range(4000) if (i % 3 == 0) == (lang == "a")) <= 1
    again = mixing.mix(docs.repartition(5), {"lang": F.col("lang")}, weights, mixing.word_count(F.col("text"))).toPandas()
    assert sorted(zip(got.doc_id, got.epoch)) == sorted(zip(again.doc_id, again.epoch))
    assert list(got.columns) == ["doc_id", "text", "lang", "epochs", "level_0", "epoch"]


def test_mixture_of_odd_documents(odd_docs, no_docs):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    got = mixing.mix(odd_docs, levels, {}, mixing.word_count(F.col("text")), budget_ratio=4.0).groupBy("doc_id").count().collect()
    assert {r["doc_id"] for r in got} >= set(range(3, 13)) and max(r["count"] for r in got) == 4
    assert mixing.mix(no_docs, levels, {}, mixing.word_count(F.col("text"))).count() == 0


def test_mixture_meets_its_weights_in_packed_tokens(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 100), "en", "src1") for i in range(300)]
    rows += [(i, "".join(rng.choices("喝咖啡", k=100)), "de", "src1") for i in range(300, 600)]  # made up: one word each
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.mix_sources(spark, docs, ""), "").toPandas()
    english = packed.doc_id < 300
    assert math.isclose(packed[english].length.sum() / packed[~english].length.sum(), 5 / 2, rel_tol=0.03)


# sharding ------------------------------------------------------------------------


def test_shards_follow_weights_and_grow_into_the_new_one(spark):
    tree = {"r0": {"k0": {0: 1.0, 1: 3.0}}, "r1": {"k1": {2: 2.0}, "k2": {3: 2.0}}}
    docs = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text", "1 AS shard", "2 AS run")
    got = shards.place_documents(docs, tree, shards.with_new_shard(tree, 4, 2.0)).toPandas()
    shares = got.groupby("shard").size() / len(got)
    assert np.allclose(shares, [1 / 8, 3 / 8, 2 / 8, 2 / 8], atol=0.02)
    assert set(got[got["shard"] != got.grown_shard].grown_shard) == {4}
    assert math.isclose((got.grown_shard == 4).mean(), 0.2, abs_tol=0.02)
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in got.groupby("shard"))


def test_changed_weights_move_rows_only_in_their_subtree(spark):
    before, after = shards.even_tree(8), shards.even_tree(8)
    after["region-0"]["rack-0"] = {0: 1.5, 1: 0.5}
    key = F.col("id")
    moved = spark.range(5000).select(shards.shard_of(key, before).alias("a"), shards.shard_of(key, after).alias("b")).where("a != b")
    assert {tuple(r) for r in moved.distinct().collect()} == {(1, 0)}


def test_sharding_odd_documents(odd_docs, odd_texts, no_docs):
    tree = shards.even_tree(3)
    got = shards.place_documents(odd_docs.union(odd_docs), tree, tree).toPandas()
    assert len(got) == 2 * len(odd_texts)
    for row in got.itertuples():
        data = (odd_texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert shards.place_documents(no_docs, tree, tree).count() == 0


# quality -------------------------------------------------------------------------


def test_quality_model_tells_made_up_junk_from_prose(spark, no_docs):
    rng = random.Random(3)
    rows = []
    for i in range(400):  # half of them junk that is made up for the test
        text = sentence(rng, rng.randint(5, 200))
        rows.append((i, text if i % 2 else " | ".join(w.upper() + "###" for w in text.split()), i % 2))
    rows += [(1000, None, 1), (1001, "", None), (1002, "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = docs.select("*", quality.statistics("text").alias("statistics"))
    held_out = quality.is_held_out(F.col("doc_id"))
    model = quality.fit(stats.where(~held_out))
    got = stats.where(held_out).select("doc_id", "quality", quality.score(F.col("statistics"), model).alias("score")).collect()
    known = [r for r in got if r["doc_id"] < 400]
    assert len(known) > 50 and all((r["score"] >= 0.3) == r["quality"] for r in known)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {r["doc_id"] for r in got} == {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0}
    one_class = quality.fit(stats.where("quality = 1"))
    assert all(r[0] > 0.9 for r in stats.select(quality.score(F.col("statistics"), one_class)).collect())
    unlearned = quality.fit(no_docs.select(quality.statistics("text").alias("statistics"), F.lit(1).alias("quality")))
    assert {r[0] for r in stats.select(quality.score(F.col("statistics"), unlearned)).collect()} == {0.5}


# fingerprints --------------------------------------------------------------------


def shingles(text: str, n: int) -> set:
    words = text.split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def test_minhash_likeness_is_close_to_the_shared_share(spark):
    rng = random.Random(5)
    pairs = []
    for i in range(300):
        words = [str(rng.random()) for _ in range(rng.choice((8, 40, 150, 600)))]
        cut = rng.randint(0, len(words))
        pairs.append((" ".join(words), " ".join(words[:cut] + [str(rng.random()) for _ in words[cut:]])))
    docs = spark.createDataFrame(pairs, "a string, b string")
    docs = minhash.with_fingerprint(minhash.with_fingerprint(docs, "a", "fa"), "b", "fb")
    got = docs.select("a", "b", minhash.likeness(F.col("fa"), F.col("fb")).alias("near")).collect()
    errors = []
    for r in got:
        a, b = shingles(r["a"], 5), shingles(r["b"], 5)
        errors.append(r["near"] - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def test_minhash_of_odd_documents(odd_docs, odd_texts, no_docs):
    got = {r["doc_id"]: r["fp"] for r in minhash.with_fingerprint(odd_docs, "text", "fp").collect()}
    assert got[0] == got[1] == got[2] == got[13] and got[7] == got[8] and len(set(got.values())) == 10
    assert all(len(f) == minhash.BINS * minhash.DIGITS for f in got.values())
    assert minhash.with_fingerprint(no_docs, "text", "fp").count() == 0


# near-duplicates -----------------------------------------------------------------


def least_reachable(links: list, nodes: set) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(1)
    order = rng.sample(range(1000, 1300), 300)
    links = list(zip(order, order[1:150])) + [(7, i) for i in range(20, 400)] + [(rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(90)]
    links += [(4, 4), links[0]]
    got = dict(connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect())
    links = [pair for pair in links if pair[0] != pair[1]]
    assert got == least_reachable(links, {n for pair in links for n in pair})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_trie_join_finds_every_close_pair(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(300)} | {rng.getrandbits(40) for _ in range(300)} | {0, 2**64 - 1}
    for value in list(prints)[:200]:
        for _ in range(3):
            value ^= 1 << rng.randrange(64)
            prints.add(value)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    close = [(a, b) for (a,) in signed for (b,) in signed if a < b and bin((a ^ b) % 2**64).count("1") <= 2]
    found = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 2, subtrie_size=50).collect()
    nodes = {p for (p,) in signed}
    assert least_reachable([tuple(r) for r in found], nodes) == least_reachable(close, nodes)
    assert {tuple(sorted(r)) for r in found} - set(close) == set() or len(found) < len(close)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in joined]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_duplicates_of_odd_documents(odd_docs, odd_texts, no_docs):
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(odd_texts)}
    assert {i: f for i, (f, _) in got.items()} == prints
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    assert {i: c for i, (_, c) in got.items()} == least_reachable(links, set(prints))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark, no_docs):
    rng = random.Random(8)
    a, b, c, d, e = (sentence(rng, 60) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (3, b), (5, b + " "), (5, c), (None, d), (None, d), (None, d + " "), (None, c), (7, e), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len(got) == 6 and {(1, a), (3, b), (5, c), (7, e), (9, "")} < set(got)
    assert [t.strip() for i, t in got if i is None] == [d]
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, no_docs, "").count() == 0


# repeated passages ---------------------------------------------------------------


def expected_repeats(texts: list, length: int) -> list:
    first: dict = {}
    words = [(t or "").encode().split() for t in texts]
    for i, own in enumerate(words):
        for a in range(len(own) - length + 1):
            first.setdefault(tuple(own[a : a + length]), i)
    out = []
    for i, own in enumerate(words):
        gone = [False] * len(own)
        for a in range(len(own) - length + 1):
            if first[tuple(own[a : a + length])] < i:
                gone[a : a + length] = [True] * length
        kept = [w for w, g in zip(own, gone) if not g]
        out.append((i, len(own), sum(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return out


def test_levels_double_up_to_full_windows():
    assert repeats.level_lengths(50) == [25, 50] and repeats.level_lengths(7) == [7]
    assert repeats.level_lengths(201) == [13, 26, 51, 101, 201]


@pytest.mark.parametrize("short_words", [1, 4, 100])
def test_any_number_of_levels_finds_the_same_passages(spark, odd_docs, odd_texts, monkeypatch, short_words):
    monkeypatch.setattr(repeats, "SHORT_WORDS", short_words)
    monkeypatch.setattr(repeats, "COMMON_SHARE", 20)
    columns = ["doc_id", "n_words", "n_removed", "kept_digest"]
    assert sorted(map(tuple, repeats.find_repeats(odd_docs).select(columns).collect())) == expected_repeats(odd_texts, 50)


def test_repeated_passages_equal_brute_force(spark, odd_docs, odd_texts):
    columns = ["doc_id", "n_words", "n_removed", "kept_digest"]
    assert sorted(map(tuple, repeats.find_repeats(odd_docs).select(columns).collect())) == expected_repeats(odd_texts, 50)
    rng = random.Random(11)
    passages = [sentence(rng, rng.randint(3, 40)) for _ in range(12)]
    texts = [" ".join(rng.choice(passages) for _ in range(rng.randint(0, 6))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for length in (5, 20):
        got = repeats.find_repeats(docs, length).select(columns).collect()
        assert sorted(map(tuple, got)) == expected_repeats(texts, length)


def test_removal_keeps_the_layout_and_all_columns(spark, odd_docs, no_docs):
    rng = random.Random(12)
    shared = sentence(rng, 50)
    rows = [(1, shared, "x"), (2, f"Title\n\n{shared} \nlast  line", "y"), (3, shared, "z"), (4, None, None), (4, None, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept_text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, shared, "x"), (2, "Title\n\nlast  line", "y"), (4, None, None), (4, None, None)]
    assert repeats.remove_repeats(odd_docs).columns == odd_docs.columns
    assert repeats.remove_repeats(no_docs).count() == 0
