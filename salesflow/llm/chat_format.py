"""Chat formatting: conversations of typed content parts as training text.

A message is a list of parts: text, image, audio or document. A visitor turns
each part into text in order: text itself, with control strings escaped, or a
placeholder whose attachment is recorded with the number of tokens that it
expands to. A conversation becomes a list of segments, whose texts joined are
the formatted conversation and whose `loss` marks what a model learns to say.
Everything is built from Spark's own functions.

Defined results for odd input: null roles and texts are empty; a part of
unknown type counts as text; turns with equal or null numbers are ordered by
role and content; rows without conv_id are one conversation; repeated rows are
repeated turns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# What one unit of an attachment (an image tile, a second, a page) expands to.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 640}
# Strings that this template or common others give a meaning; "<|" begins all marks of this one.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
PART = "struct<type:string,text:string,uri:string,units:int>"


def _inside(mark: str) -> str:
    """A pattern for `mark` behind a control string's first character, with any number of escapes after it."""
    places = []
    for first in sorted({c[0] for c in CONTROLS}):
        rest = "|".join(re.escape(c[1:]) for c in CONTROLS if c[0] == first)
        places.append(f"(?<={re.escape(first)}){mark}(?=~*(?:{rest}))")
    return "|".join(places)


def escape(text: Column) -> Column:
    """Break every control string with a ~ behind its first character; already broken ones get one more."""
    return F.regexp_replace(text, _inside(""), "~")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _inside("~"), "")


def visit(part: Column) -> Column:
    """A content part as text, with its attachment and the tokens that it expands to."""
    kind = F.lower(part["type"])
    units = F.coalesce(part["units"], F.lit(1))
    attached = kind.isin(*TOKENS_PER_UNIT)
    tokens = F.coalesce(*(F.when(kind == k, units * n) for k, n in TOKENS_PER_UNIT.items()), F.lit(0))
    return F.struct(
        F.when(attached, F.concat(F.lit("<|"), kind, F.lit("|>")))
        .otherwise(escape(F.coalesce(part["text"], F.lit("")))).alias("text"),
        F.coalesce(attached, F.lit(False)).alias("attached"), kind.alias("type"), part["uri"].alias("uri"),
        tokens.alias("tokens"))


def text_parts(text: Column) -> Column:
    """Content parts of a message that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("int").alias("units")).cast(PART))


def format_chats(messages: DataFrame) -> DataFrame:
    """(conv_id, segments, attachments) per conversation of `messages(conv_id, turn, role, parts)`.

    segments: array of (text, loss). attachments: array of (turn, type, uri,
    tokens) in the order of their placeholders.
    """
    role = F.coalesce("role", F.lit(""))
    turns = messages.select("conv_id", F.struct(
        "turn", role.alias("role"), F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visit).alias("parts"),
        escape(role).alias("name")).alias("t"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        learnt = t["role"] == "assistant"
        return F.concat(
            F.array(segment(F.concat(F.lit(TURN), t["name"], F.lit(SAYS)), F.lit(False))),
            F.transform(t["parts"], lambda p: segment(p["text"], learnt & ~p["attached"])),
            F.array(segment(F.lit(END), F.lit(False))))

    def attachments(t: Column) -> Column:
        return F.transform(F.filter(t["parts"], lambda p: p["attached"]),
                           lambda p: F.struct(t["turn"].alias("turn"), p["type"].alias("type"), p["uri"].alias("uri"),
                                              p["tokens"].alias("tokens")))

    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        F.flatten(F.transform("turns", attachments)).alias("attachments"))


def formatted(segments: str = "segments") -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(chat: Column) -> Column:
    """(role, text) of every turn of a formatted conversation; attachments stay placeholders."""
    turns = F.slice(F.split(chat, re.escape(TURN)), 2, 2**30)
    fields = F.transform(turns, lambda t: F.split(t, f"{re.escape(SAYS)}|{re.escape(END)}"))
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))


def unescape_each(segments: Column) -> Column:
    """The texts of segments, each unescaped by itself, joined."""
    return F.array_join(F.transform(segments, lambda s: unescape(s["text"])), "")
