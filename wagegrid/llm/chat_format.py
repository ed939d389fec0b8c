"""Conversations as one training text each, in a grammar that can be read back exactly.

A turn is written as::

    ### role: text
    </turn>

The parser is deterministic: a line end followed by ``</turn>`` closes a turn.  Every
turn is rendered and parsed on its own first.  Where the parser returns something else
than the text, the text holds control strings; each of these gets one more backslash in
front, which the parser takes away again.  Other texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_OPEN, _CLOSE = "### ", "</turn>"
_CONTROL = f"({_OPEN}|{_CLOSE})"
# The close of a turn; inside a text it has a backslash in front.
_END = rf"(?<=\n){_CLOSE}\n"


def _header(role: Column) -> Column:
    return F.concat(F.lit(_OPEN), F.url_encode(role), F.lit(": "))


def _rendered(role: Column, body: Column) -> Column:
    return F.concat(_header(role), body, F.lit(f"\n{_CLOSE}\n"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def _unescaped(body: Column) -> Column:
    return F.regexp_replace(body, rf"\\{_CONTROL}", "$1")


def _parsed(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""

    def turn(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(_OPEN) + 1)), ": ", 1)
        start = F.char_length(role) + len(_OPEN) + 3
        body = F.substr(block, start, F.char_length(block) - start)
        return F.struct(
            F.url_decode(role).alias("role"),
            _unescaped(body).alias("text"),
        )

    blocks = F.split(formatted, _END, -1)
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turn)


def format_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans``, ``parsed``, ``identical``.

    ``loss_spans`` are the places of the assistant's texts in ``formatted``, end exclusive: ``start`` and ``end`` in
    characters, ``first_byte`` and ``end_byte`` in its UTF-8 form; ``parsed`` the turns read back from ``formatted``; ``identical``
    whether they equal the source.  Turns stand in the order of their number, then role, then
    text; null numbers come first, repeated rows are turns of their own.  A null role or text is
    empty; turns without a conversation id form one conversation.  Other columns are ignored.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    plain = _parsed(_rendered(F.col("role"), F.col("text")))
    same = (F.size(plain) == 1) & (F.get(plain, F.lit(0))["text"] == F.col("text"))
    rows = rows.withColumn("body", F.when(same, F.col("text")).otherwise(_escaped(F.col("text"))))
    in_order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    written = _rendered(F.col("role"), F.col("body"))
    rows = rows.select(
        "conversation",
        F.row_number().over(in_order).alias("n"),
        "role",
        F.xxhash64("role", "text").alias("digest"),
        written.alias("written"),
        F.sum(F.char_length(written).cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum(F.octet_length(written).cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto_byte"),
        F.char_length(_header(F.col("role"))).alias("header"),
    )
    # Headers and closes are ASCII, so they have as many bytes as characters.
    close = len(f"\n{_CLOSE}\n")
    span = F.struct(
        (F.col("upto") - F.char_length("written") + F.col("header")).alias("start"),
        (F.col("upto") - close).alias("end"),
        (F.col("upto_byte") - F.octet_length("written") + F.col("header")).alias("first_byte"),
        (F.col("upto_byte") - close).alias("end_byte"),
    )
    whole = rows.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("n", "written", "digest"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == ASSISTANT, span))).alias("loss_spans"),
    )
    whole = whole.select("conversation", "loss_spans", F.col("turns.digest").alias("digests"), F.array_join("turns.written", "").alias("formatted"))
    whole = whole.withColumn("parsed", _parsed(F.col("formatted")))
    return whole.select(
        F.col("conversation").alias(conversation_col),
        "formatted",
        "loss_spans",
        "parsed",
        (F.transform("parsed", lambda t: F.xxhash64(t["role"], t["text"])) == F.col("digests")).alias("identical"),
    )


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, as an array.

    They are cut from the bytes, where a place is found without reading all that stands before it.
    """

    def cut(data: Column) -> Column:
        piece = lambda s: F.substr(data, (s["first_byte"] + 1).cast("int"), (s["end_byte"] - s["first_byte"]).cast("int"))
        return F.transform(loss_spans, lambda s: _unescaped(piece(s).cast("string")))

    # The array of one hands the same bytes to every cut.
    return F.get(F.transform(F.array(formatted.cast("binary")), cut), F.lit(0))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation, as counts and digests."""
    formatted = format_conversations(turns)
    said = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(masked_texts(F.col("formatted"), F.col("loss_spans")), "")
    return formatted.withColumns({"said": said, "learned": learned}).select(
        "conv_id",
        F.size("parsed").cast("long").alias("n_turns"),
        F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "identical",
    )
