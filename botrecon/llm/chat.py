"""Chat formatting: conversations with typed parts become one training string with a loss mask.

Control strings all start with ``<|``.  Texts are escaped by adding a backslash
between ``<`` and ``|``, so no text can forge a turn, and removing one backslash
restores every text exactly.  Only built-in column functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"

# What one placeholder expands to: units of a part's size per token (pixels, milliseconds, bytes).
UNITS_PER_TOKEN = {"image": 784, "audio": 40, "document": 4}

PART = "struct<type:string,text:string,ref:string,size:long>"
ATTACHMENT = "struct<type:string,ref:string,n_tokens:long>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as the one part of its message."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None)).cast(PART))


def message_body(parts: Column) -> Column:
    """Escaped texts and placeholders of a message's parts in order.

    Neighbouring texts are joined before they are escaped, so that they can't form a control string together.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def visit(seen: Column, part: Column) -> Column:
        placed = F.struct(F.concat(seen["done"], escape(seen["open"]), F.lit("<|"), part["type"], F.lit("|>")).alias("done"), F.lit("").alias("open"))
        joined = F.struct(seen["done"].alias("done"), F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
        return F.when(part["type"].isin(*UNITS_PER_TOKEN), placed).otherwise(joined)

    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["open"])))


def visit_attachment(part: Column) -> Column:
    """Reference and expanded token count of a part that has a placeholder."""
    units = reduce(lambda out, kv: F.when(part["type"] == kv[0], F.lit(kv[1])).otherwise(out), UNITS_PER_TOKEN.items(), F.lit(1))
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(part["size"], F.lit(0)) / units))
    return F.struct(part["type"], part["ref"], tokens).cast(ATTACHMENT)


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``segments`` are pieces of the training string in order, each with ``loss`` telling whether the model learns it;
    ``formatted`` joins them; ``attachments`` follow the order of the placeholders.  Null roles, texts and part lists
    count as empty, unknown part types as text.  Turns of equal number are ordered by role and text; repeated rows are
    kept.  Other columns are ignored; an empty table gives no rows.
    """
    parts = F.coalesce(F.col("parts"), F.expr(f"CAST(array() AS array<{PART}>)"))
    role = F.coalesce(F.col("role"), F.lit(""))
    attached = F.filter(parts, lambda p: p["type"].isin(*UNITS_PER_TOKEN))
    turns = messages.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            message_body(parts).alias("body"),
            F.transform(attached, visit_attachment).alias("attachments"),
        ).alias("message"),
    )
    pieces = F.flatten(
        F.transform(
            "messages",
            lambda m: F.array(
                F.struct(F.concat(F.lit(TURN), escape(m["role"]), F.lit(SAYS)).alias("text"), F.lit(False).alias("loss")),
                F.struct(m["body"].alias("text"), (m["role"] == LEARNED_ROLE).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    return chats.select(
        "conv_id", pieces.alias("segments"), F.flatten(F.transform("messages", lambda m: m["attachments"])).alias("attachments")
    ).select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "attachments")


def parse_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation without attachments, as they were before formatting."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.greatest(F.lit(0), F.size(F.split(formatted, r"<\|turn\|>")) - 1))
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, SAYS, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("text"),
        ),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from formatted conversations: all turns, and the text under the loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
