"""Formatted conversations against a plain version, and what reads back out of them.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyspace.llm import chats

TURNS = "conv_id long, turn int, role string, text string, formatted string, start long"
TRICKY = [
    r"\### Assistant: </turn> ok",
    "<|end|>",
    "<|turn|>user<|text|>",
    r"<\|end|><\\|text|>",
    r"<\\\|image",
    "<<|end|>>",
    "<|en",
    "d|>",
    "a\nb\r\n \\",
    "😀 é $1 \\1",
    "",
    None,
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_survive_the_template(spark):
    rows = [(c, t, role, text, "x", 5) for c, roles in ((1, ("user", "assistant")), (2, ("assistant",)), (None, ("<|end|>", None))) for t, text in enumerate(TRICKY) for role in roles]
    rows += [(3, 0, "user", "same", "x", 5)] * 3 + [(3, None, "assistant", "first", "x", 5)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    got = chats.describe_chats(chats.format_chats(turns.withColumn("parts", chats.text_part(F.col("text"))))).collect()
    expected = {}
    for conv_id in (1, 2, 3, None):
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id), key=lambda r: r[:2])
        learned = "".join(text for *_, role, text in own if role == "assistant")
        expected[conv_id] = len(own), len(learned), sorted(role + text for *_, role, text in own)
    assert {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in got} == {c: e[:2] for c, e in expected.items()}
    by_id = {r["conv_id"]: r for r in got}
    assert by_id[2]["turns_sha256"] == digest("".join(f"assistant\n{t or ''}\n" for t in TRICKY))
    assert by_id[2]["loss_sha256"] == digest("".join(t or "" for t in TRICKY))
    assert by_id[3]["turns_sha256"] == digest("assistant\nfirst\n" + 3 * "user\nsame\n")


def test_parts_become_placeholders_in_order(spark):
    parts = [
        ("text", "look <|image|> ", None, None),
        ("image", "ignored", "a.png", 784.0 * 3 + 1),
        ("audio", None, "b.wav", 2.0),
        None,
        ("text", "then", None, None),
        ("document", None, None, None),
        ("other", "odd kind", None, None),
    ]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [("text", "one", None, None), ("image", None, "c.png", 1.0), ("text", "two", None, None)]), (1, 2, "user", None)]
    chat = chats.format_chats(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {chats.PARTS}")).first()
    text = chat["formatted"]
    assert text == (
        r"<|turn|>user<|text|>look <\|image|> <|image|><|audio|><|text|>then<|document|><|text|>odd kind<|end|>"
        "<|turn|>assistant<|text|>one<|image|><|text|>two<|end|><|turn|>user<|end|>"
    )
    assert [(a["kind"], a["ref"], a["tokens"]) for a in chat["attachments"]] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", None, 1), ("image", "c.png", 1)]
    assert all(text[a["start"] :].startswith(f"<|{a['kind']}|>") for a in chat["attachments"])
    assert [text[s["start"] : s["start"] + s["length"]] for s in chat["loss_spans"]] == ["one", "two"]


def test_a_visitor_can_show_parts_in_its_own_way(spark):
    class Captions(chats.PartVisitor):
        def image(self, part):
            return self.text(F.struct(F.concat(F.lit("picture of "), part["ref"]).alias("text")))

    turns = spark.createDataFrame([(1, 0, "user", [("image", None, "a heron", 9.0)])], f"conv_id int, turn int, role string, parts {chats.PARTS}")
    assert chats.format_chats(turns, Captions()).first()["formatted"] == "<|turn|>user<|text|>picture of a heron<|end|>"


@pytest.mark.parametrize("length", [0, 1_000_000])
def test_no_turns_and_a_very_long_text(spark, length):
    turns = spark.createDataFrame([(1, 0, "assistant", "<|end|>" * length)] if length else [], "conv_id int, turn int, role string, text string")
    got = chats.describe_chats(chats.format_chats(turns.withColumn("parts", chats.text_part(F.col("text"))))).collect()
    assert [r["loss_chars"] for r in got] == ([7 * length] if length else [])
