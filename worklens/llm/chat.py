"""Chat conversations as training text with a loss mask.

A turn holds typed parts: text, or an image, audio clip or document that the
text refers to. Formatting flattens the parts in order. An attachment becomes a
placeholder and is recorded with its reference and the number of tokens that
take its place in training. Text is escaped, so that no text can be taken for
a control string, and ``read_turns`` gives back the turns as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "\n<|im_end|>\n"
#: What tokenizers of common chat models read as control strings.
CONTROL = r"<\|[a-z_]+\|>|</?s>|\[/?INST\]|<</?SYS>>"
#: Tokens that stand for an attachment that brings no count of its own.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART_TYPE = "struct<type: string, text: string, ref: string, tokens: int>"


def escape(text: Column) -> Column:
    """Text with one more backslash before each control string in it."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+)({CONTROL})", r"\\$1$2")


def unescape(text: Column) -> Column:
    """Text as it was before ``escape``."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+)({CONTROL})", "$1$2")


def text_parts(text: Column) -> Column:
    """The content of a turn that is only text; null counts as empty."""
    return F.array(F.struct(
        F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")))


def _placeholder(part: Column) -> Column:
    """An attachment's control string, on a line of its own."""
    return F.concat(F.lit("\n<|"), F.regexp_replace(F.lower(part["type"]), "[^a-z_]", "_"), F.lit("|>\n"))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _part_tokens(part: Column) -> Column:
    default = F.coalesce(*(F.when(part["type"] == kind, F.lit(tokens)) for kind, tokens in PART_TOKENS.items()), F.lit(0))
    return F.coalesce(part["tokens"], default)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has conv_id, turn, role and content, an array of parts with
    type, text, ref and tokens; other columns play no part. Returns conv_id,
    formatted, loss (start, counted from 1, and length in characters of each
    assistant turn's content), attachments (turn, type, ref and tokens, in
    order) and attachment_tokens. Turns are ordered by turn, then role and
    content, nulls first; rows that repeat are turns of their own. Null roles,
    contents and texts count as empty, and a null conv_id is a conversation. A
    conversation is one row and has to fit in a task's memory. An empty table
    gives an empty result.
    """
    content = F.coalesce(F.col("content"), F.array().cast(f"array<{PART_TYPE}>"))
    # Neighbouring texts are escaped as one, as a control string may begin in one and end in the next.
    body = F.aggregate(
        content, F.struct(F.lit("").alias("done"), F.lit("").alias("text")),
        lambda so_far, part: F.when(_is_text(part), F.struct(
            so_far["done"].alias("done"), F.concat(so_far["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))).otherwise(F.struct(
                F.concat(so_far["done"], escape(so_far["text"]), _placeholder(part)).alias("done"), F.lit("").alias("text"))),
        lambda found: F.concat(found["done"], escape(found["text"])))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"))
        .withColumn("body", body)
        .withColumn("head", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")))
        .withColumn("position", F.row_number().over(in_order))
        .withColumn("end", F.sum(F.length("head") + F.length("body") + F.lit(len(END))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    attachments = F.transform(F.filter("content", lambda part: ~_is_text(part)), lambda part: F.struct(
        F.col("turn"), part["type"].alias("type"), part["ref"].alias("ref"), _part_tokens(part).alias("tokens")))
    turn = F.struct(
        "position", F.concat("head", "body", F.lit(END)).alias("text"), (F.col("role") == "assistant").alias("learned"),
        F.struct((F.col("end") - len(END) - F.length("body") + 1).cast("int").alias("start"), F.length("body").alias("length")).alias("span"),
        attachments.alias("attachments"))
    return (
        rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id", F.concat_ws("", "turns.text").alias("formatted"),
            F.transform(F.filter("turns", lambda x: x["learned"]), lambda x: x["span"]).alias("loss"),
            F.flatten("turns.attachments").alias("attachments"))
        .withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda total, x: total + x)))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted conversation, texts unescaped and placeholders left in place."""
    pieces = F.split(formatted, rf"(?<!\\)<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.size(pieces)), lambda piece: F.struct(
        F.url_decode(F.substring_index(piece, "\n", 1)).alias("role"),
        unescape(F.substring(
            piece, F.locate("\n", piece) + 1, F.length(piece) - F.locate("\n", piece) - F.lit(len(END)))).alias("text")))


def read_learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.concat_ws("", F.transform(loss, lambda span: unescape(F.substring(formatted, span["start"], span["length"]))))
