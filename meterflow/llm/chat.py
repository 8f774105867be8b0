"""Formatting conversations of typed content parts for training.

A message is a list of parts: text, images, audio or documents. Text is written
out; every other part becomes a placeholder in its place, and what it stands for
is recorded in order: where it comes from and how many tokens the model puts
there. A template marks where turns begin and end. If a text itself contains one
of the template's control strings, a backslash after its first character keeps
it from being read as control; ``plain`` takes that backslash out again.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,uri:string,units:bigint>>"
# Placeholder of each kind of part, and the tokens that one unit takes: a tile of an image, a second of audio, a page.
PLACEHOLDERS = {"image": ("[IMG]", 256), "audio": ("[AUDIO]", 25), "document": ("[DOC]", 1024)}
BEGIN, ROLE_BEGIN, ROLE_END, END = "<s>", "[INST]", "[/INST]", "</s>"
_CONTROL = r"(/?s>|/?INST\]|IMG\]|AUDIO\]|DOC\])"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def plain(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A message of one text part."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("uri"), none.cast("long").alias("units"))
    return F.array(part)


def _written(parts: Column) -> Column:
    """What a message's parts put into the formatted text; parts of unknown type count as their text.

    Texts between two placeholders are joined before they are escaped, since a
    control string may begin in one part and end in the next.
    """
    placeholder = F.create_map(*[F.lit(x) for kind, (mark, _) in PLACEHOLDERS.items() for x in (kind, mark)])
    places = F.filter(F.transform(parts, lambda part, i: F.when(part["type"].isin(*PLACEHOLDERS), i + 1)), lambda i: i.isNotNull())
    starts = F.concat(F.array(F.lit(0)), places)

    def stretch(start: Column, k: Column) -> Column:
        """The placeholder at ``start``, if there is one, and all text up to the next."""
        end = F.coalesce(F.get(places, k), F.size(parts) + 1)
        texts = F.transform(F.slice(parts, start + 1, end - start - 1), lambda part: part["text"])
        mark = F.coalesce(F.element_at(placeholder, F.get(parts, start - 1)["type"]), F.lit(""))
        return F.concat(F.when(start > 0, mark).otherwise(""), escaped(F.array_join(texts, "")))

    return F.array_join(F.transform(starts, stretch), "")


def _attachment(part: Column) -> Column:
    each = F.element_at(F.create_map(*[F.lit(x) for kind, (_, n) in PLACEHOLDERS.items() for x in (kind, n)]), part["type"])
    tokens = (F.coalesce(part["units"], F.lit(1)) * each).cast("long")
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"), tokens.alias("tokens"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training text for each conversation of ``messages(conv_id, turn, role, parts)``.

    Returns ``conv_id``, ``formatted``, ``loss`` (``array<struct<start, length>>``:
    the characters of the trained role's messages, counted from 0),
    ``attachments`` (``array<struct<type, uri, tokens>>``, in the order of their
    placeholders) and ``attachment_tokens``. Messages go by turn; ties go by
    role, then content, and repeated rows stay. Null text, parts and roles are
    empty; a part without units is one unit. Messages without a conv_id form one
    conversation. Other columns are not read.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    role = F.coalesce("role", F.lit(""))
    content = _written(parts)
    head = F.concat(F.lit(BEGIN + ROLE_BEGIN), escaped(role), F.lit(ROLE_END))
    others = F.filter(parts, lambda part: part["type"].isin(*PLACEHOLDERS))
    message = F.struct(
        F.col("turn"), role.alias("role"), content.alias("content"), head.alias("head"), F.transform(others, _attachment).alias("attachments")
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))

    def step(state: Column, turn: Column) -> Column:
        start, length = state["at"] + F.length(turn["head"]), F.length(turn["content"])
        span = F.array(F.struct(start.cast("long").alias("start"), length.cast("long").alias("length")))
        loss = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["loss"], span)).otherwise(state["loss"])
        return F.struct((start + length + len(END)).cast("long").alias("at"), loss.alias("loss"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("loss"))
    written = F.transform("turns", lambda turn: F.concat(turn["head"], turn["content"], F.lit(END)))
    attachments = F.flatten(F.transform("turns", lambda turn: turn["attachments"]))
    return turns.select(
        "conv_id",
        F.array_join(written, "").alias("formatted"),
        F.aggregate("turns", nothing, step, lambda state: state["loss"]).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>``: the messages that a formatted text holds, with placeholders as they stand."""
    pieces = F.filter(F.split(formatted, END), lambda piece: piece != "")
    whole = r"(?s)^<s>\[INST\](.*?)\[/INST\](.*)$"
    return F.transform(
        pieces,
        lambda p: F.struct(plain(F.regexp_extract(p, whole, 1)).alias("role"), plain(F.regexp_extract(p, whole, 2)).alias("text")),
    )


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, end to end."""
    return F.array_join(F.transform(loss, lambda s: plain(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)`` and summarise what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text,
    line end for each turn), ``loss_chars`` and ``loss_sha256`` (of the text
    under the loss mask), ``formatted_chars`` and the ``formatted`` text.
    """
    done = format_conversations(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = trained_text(F.col("formatted"), F.col("loss"))
    return done.withColumn("turns", read_turns(F.col("formatted"))).withColumn("trained", trained).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
