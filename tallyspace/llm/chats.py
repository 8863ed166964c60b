"""Format conversations as training texts, in column expressions alone.

A turn's content is a list of typed parts.  A visitor says what each kind of part becomes in the text: a
text stands there itself, an attachment becomes a placeholder, and its reference and the number of tokens
that take the placeholder's place are noted beside the text.  A formatted conversation looks like this::

    <|turn|>user<|text|>What is this?<|image|><|end|><|turn|>assistant<|text|>A heron.<|end|>

Control strings inside roles and texts get one more backslash after their first character, so that only
the template's own are control strings, and reading takes the backslash off again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTACHMENTS = ("image", "audio", "document")
TURN, END, TEXT = "<|turn|>", "<|end|>", "<|text|>"
CONTROL_NAMES = "|".join(("turn", "end", "text", *ATTACHMENTS))
PARTS = "array<struct<kind:string,text:string,ref:string,amount:double>>"
#: Tokens for each pixel of an image, second of audio and page of a document.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 800.0}


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return F.regexp_replace(text, rf"<(\\*)\|(?=(?:{CONTROL_NAMES})\|>)", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*)\|(?=(?:{CONTROL_NAMES})\|>)", r"<$1|")


class PartVisitor:
    """What each kind of content part becomes: ``shown`` in the text, and the ``tokens`` that its placeholder stands for.

    Override a method to show a kind of part in another way, but keep what it shows one control string and escaped text.
    """

    def __init__(self, tokens_per_unit: Mapping[str, float] = TOKENS_PER_UNIT):
        self.tokens_per_unit = tokens_per_unit

    def visit(self, part: Column) -> Column:
        """Parts of an unknown kind count as text."""
        shown = F.when(F.lit(False), self.text(part))
        for kind in ATTACHMENTS:
            shown = shown.when(part["kind"] == kind, getattr(self, kind)(part))
        return shown.otherwise(self.text(part))

    def text(self, part: Column) -> Column:
        return self.shown(F.concat(F.lit(TEXT), escape(F.coalesce(part["text"], F.lit("")))), F.lit(0))

    def image(self, part: Column) -> Column:
        return self.attachment("image", part)

    def audio(self, part: Column) -> Column:
        return self.attachment("audio", part)

    def document(self, part: Column) -> Column:
        return self.attachment("document", part)

    def attachment(self, kind: str, part: Column) -> Column:
        """A placeholder stands for one token at least."""
        tokens = F.ceil(F.coalesce(part["amount"], F.lit(0.0)) * self.tokens_per_unit[kind])
        return self.shown(F.lit(f"<|{kind}|>"), F.greatest(tokens, F.lit(1)))

    def shown(self, text: Column, tokens: Column) -> Column:
        return F.struct(text.alias("shown"), tokens.cast("long").alias("tokens"))


def text_part(text: Column) -> Column:
    """The parts of a turn that is nothing but text."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.alias("ref"), nothing.alias("amount"))).cast(PARTS)


def format_turn(opening: Column, visited: Column, is_learned: Column) -> Column:
    """The turn's text, and where in it the texts to learn and the attachments begin."""

    def place(part: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(visited, F.lit(1), i), F.lit(0), lambda n, p: n + F.length(p["as"]["shown"]))
        start = (F.length(opening) + before).cast("long")
        return F.struct(start.alias("start"), F.length(part["as"]["shown"]).cast("long").alias("length"), part["kind"], part["ref"], part["as"]["tokens"])

    placed = F.transform(visited, place)
    learned = F.filter(placed, lambda p: is_learned & (p["tokens"] == 0) & (p["length"] > len(TEXT)))
    return F.struct(
        F.concat(opening, F.array_join(F.transform(visited, lambda p: p["as"]["shown"]), ""), F.lit(END)).alias("text"),
        F.transform(learned, lambda p: F.struct((p["start"] + len(TEXT)).alias("start"), (p["length"] - len(TEXT)).alias("length"))).alias("learned"),
        F.filter(placed, lambda p: p["tokens"] > 0).alias("attached"),
    )


def format_chats(turns: DataFrame, visitor: PartVisitor | None = None, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments.

    ``turns`` has conv_id, turn, role and ``parts`` (see ``PARTS``): kind, text, and for attachments ref and
    amount, in pixels, seconds or pages.  ``loss_spans`` are the places (start, length) of the texts of
    ``learned_role``; ``attachments`` lists start, kind, ref and tokens in the order of the placeholders.  All
    places count code points of ``formatted`` from 0.

    Turns are ordered by ``turn``, null first, then by role and content; repeated rows are repeated turns.  Null
    roles and texts are empty, null parts make a turn without content, and a null conv_id is a conversation, too.
    Other columns are left out.  An empty table gives no rows.  A conversation has to fit one row.
    """
    visitor = visitor or PartVisitor()
    parts = F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: p.isNotNull())
    visited = F.transform(parts, lambda p: F.struct(visitor.visit(p).alias("as"), p["kind"].alias("kind"), p["ref"].alias("ref")))
    opening = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))))
    is_learned = F.coalesce(F.col("role") == learned_role, F.lit(False))
    rows = turns.select("conv_id", "turn", opening.alias("opening"), is_learned.alias("is_learned"), visited.alias("visited"))
    rows = rows.select("conv_id", "turn", format_turn(*(F.col(c) for c in ("opening", "visited", "is_learned"))).alias("shown"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "shown").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum(F.length("shown.text").cast("long")).over(in_order) - F.length("shown.text")
    moved = rows.select("conv_id", before.alias("start"), "shown").select(
        "conv_id",
        F.struct(
            "start",
            "shown.text",
            F.transform("shown.learned", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), s["length"])).alias("learned"),
            F.transform(
                "shown.attached", lambda a: F.struct((a["start"] + F.col("start")).alias("start"), a["kind"], a["ref"], a["tokens"])
            ).alias("attached"),
        ).alias("turn"),
    )
    chats = moved.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return chats.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.flatten("turns.learned").alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: role, and parts with kind and text (null for attachments)."""

    def read_part(part: Column) -> Column:
        kind = F.regexp_extract(part, r"^<\|(\w+)\|>", 1)
        text = F.when(kind == "text", unescape(F.substring(part, F.lit(len(TEXT) + 1), F.length(part))))
        return F.struct(kind.alias("kind"), text.alias("text"))

    def read_turn(pieces: Column) -> Column:
        opening = F.get(pieces, F.lit(0))
        role = unescape(F.substring(opening, F.lit(len(TURN) + 1), F.length(opening)))
        return F.struct(role.alias("role"), F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), read_part).alias("parts"))

    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda turn: turn != "")
    return F.transform(F.transform(turns, lambda turn: F.split(turn, rf"(?=<\|(?:{CONTROL_NAMES})\|>)")), read_turn)


def read_learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def describe_chats(chats: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, from what can be read back out of them.

    conv_id, n_turns, turns_sha256 (over role and text of each turn, a line feed after both), loss_chars and
    loss_sha256 (over the texts under the loss mask), formatted_chars, n_attachments and attachment_tokens.
    """
    read = chats.select("*", read_turns(F.col("formatted")).alias("turns"), F.array_join(read_learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), F.array_join(t["parts"]["text"], ""), F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )
