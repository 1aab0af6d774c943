"""Chat turns to training text under one template, and back.

    <|im_start|>role\\ntext<|im_end|>\\n

A turn is a list of typed parts. Text parts are kept; an image, audio clip or document becomes a
placeholder such as ``<|image|>`` at its place, its reference is recorded in order, and it counts
as many tokens as the model will expand it to. Parts of any other type become ``<|other|>`` and are recorded alike. A text that spells a control string is escaped by a
backslash between ``<`` and ``|``, which reading back removes. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART_TYPE = "array<struct<type: string, text: string, ref: string, tokens: int>>"
ATTACHMENTS = ("image", "audio", "document")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_part(text: Column) -> Column:
    """A turn that is nothing but text, as a list of parts."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("tokens"))
    ).cast(PART_TYPE)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _written(parts: Column) -> Column:
    """The template text of all parts in order.

    Neighbouring text parts are joined before they are escaped, so that no control string can be put together from
    pieces. Placeholders close what is open.
    """

    def add(done: Column, part: Column) -> Column:
        kind = F.when(part["type"].isin(*ATTACHMENTS), part["type"]).otherwise("other")
        placed = F.concat(done["closed"], escape(done["open"]), F.lit("<|"), kind, F.lit("|>"))
        return F.struct(
            F.when(_is_text(part), done["closed"]).otherwise(placed).alias("closed"),
            F.when(_is_text(part), F.concat(done["open"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("open"),
        )

    start = F.struct(F.lit("").alias("closed"), F.lit("").alias("open"))
    return F.aggregate(parts, start, add, lambda done: F.concat(done["closed"], escape(done["open"])))


def format_conversations(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans``, ``attachments``, ``attachment_tokens``.

    ``parts`` is an array of PART_TYPE, or a plain string. Turns are put in the order of ``turn``;
    null turns come first, and equal turns are ordered by role and text. Repeated rows are repeated
    turns. A null role or text is empty. ``loss_spans`` holds (start, length) in code points of
    each trained turn's text inside ``formatted``. Other columns are ignored; an empty table gives
    no rows. A null conversation id is one conversation.
    """
    content = F.col(parts) if turns.schema[parts].dataType.typeName() == "array" else text_part(F.col(parts))
    turn_rows = turns.select(
        F.col(conv_id),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"),
            _written(F.coalesce(content, F.array().cast(PART_TYPE))).alias("text"),
            F.transform(
                F.filter(content, lambda p: ~_is_text(p)),
                lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")),
            ).alias("attachments"),
        ).alias("t"),
    )
    ordered = turn_rows.groupBy(conv_id).agg(F.sort_array(F.collect_list("t")).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")))
    tail = END + "\n"
    built = ordered.withColumn("heads", heads).withColumn(
        "spans",
        F.aggregate(
            F.arrays_zip("heads", "turns"),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")),
            lambda done, x: F.struct(
                (done["at"] + F.length(x["heads"]) + F.length(x["turns"]["text"]) + len(tail)).alias("at"),
                F.when(
                    x["turns"]["role"] == trained_role,
                    F.concat(
                        done["spans"],
                        F.array(
                            F.struct(
                                (done["at"] + F.length(x["heads"])).alias("start"),
                                F.length(x["turns"]["text"]).alias("length"),
                            )
                        ),
                    ),
                )
                .otherwise(done["spans"])
                .alias("spans"),
            ),
        )["spans"],
    )
    attachments = F.flatten(F.transform("turns", lambda t: F.coalesce(t["attachments"], F.array())))
    return built.select(
        conv_id,
        F.array_join(
            F.transform(F.arrays_zip("heads", "turns"), lambda x: F.concat(x["heads"], x["turns"]["text"], F.lit(tail))), ""
        ).alias("formatted"),
        F.col("spans").alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(
            attachments, F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))
        ).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>, placeholders left in the text."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x, at: at > 0)
    return F.transform(
        pieces,
        lambda x: F.struct(
            _unescape_role(F.substring_index(x, "\n", 1)).alias("role"),
            unescape(
                F.substring_index(F.substr(x, F.instr(x, F.lit("\n")) + 1), END, 1)
            ).alias("text"),
        ),
    )


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped text under each loss span."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))
