"""Chat conversations as training text, with typed content parts and a loss mask.

A conversation becomes one string. Every turn is written as

    <|turn|>ROLE<|body|>TEXT<|end|>     a turn to read
    <|loss|>ROLE<|body|>TEXT<|end|>     a turn to learn from: its TEXT is the loss mask

Control strings all begin with ``<|``. Where a text holds ``<|`` itself, an ``&``
goes between the two characters (``<&|`` becomes ``<&&|``), so no text can close
or open a turn, every other text stays as it was, and reading undoes it exactly.

A message is a list of parts. A visitor per kind of part says what stands in the
text (text parts: themselves; attachments: a placeholder such as ``<|image:2|>``,
numbered by the part's place in its message) and how many tokens the model will
put there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
LEARNED_ROLE = "assistant"

IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1500


def escape(text: Column) -> Column:
    """Text with every control prefix ``<|`` broken up, reversibly."""
    return F.regexp_replace(text, r"<(&*)\|", r"<&$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``; placeholders stay."""
    return F.regexp_replace(text, r"<&(&*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message of one text part."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), text.alias("text")).cast("struct<kind:string,text:string>")
    ).cast("array<struct<kind:string,text:string>>")


def _patches(side: Column) -> Column:
    return F.ceil(side / IMAGE_PATCH)


#: Tokens that each kind of attachment expands to.
ATTACHMENT_TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": lambda p: _patches(p["width"]) * _patches(p["height"]),
    "audio": lambda p: F.ceil(p["seconds"] * AUDIO_TOKENS_PER_SECOND),
    "document": lambda p: p["pages"] * TOKENS_PER_PAGE,
}


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _visit(part: Column, at: Column) -> Column:
    number = (at + 1).cast("string")
    placeholder = F.concat(F.lit("<|"), escape(part["kind"]), F.lit(":"), number, F.lit("|>"))
    return F.struct(
        F.when(_is_text(part), F.coalesce(part["text"], F.lit(""))).alias("text"),
        F.when(~_is_text(part), placeholder).alias("placeholder"),
    )


def _tokens(part: Column) -> Column:
    found = F.lit(None).cast("long")
    for kind, rule in ATTACHMENT_TOKENS.items():
        found = F.when(part["kind"] == kind, rule(part).cast("long")).otherwise(found)
    return F.coalesce(found, F.lit(1).cast("long"))


def flatten_parts(parts: Column) -> Column:
    """The text of a message, placeholders in the order of its parts.

    Neighbouring text parts are joined before they are escaped, since a control string
    may be spread over them.
    """
    visited = F.transform(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), _visit)

    def add(said: Column, part: Column) -> Column:
        closed = F.concat(said["done"], escape(said["text"]), part["placeholder"])
        return F.struct(
            F.coalesce(closed, said["done"]).alias("done"),
            F.coalesce(F.concat(said["text"], part["text"]), F.lit("")).alias("text"),
        )

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(visited, start, add, lambda said: F.concat(said["done"], escape(said["text"])))


def attachments(parts: Column) -> Column:
    """What the placeholders stand for: part number, kind, reference, expanded tokens."""
    numbered = F.transform(
        F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")),
        lambda p, i: F.struct(
            (i + 1).alias("part"),
            F.coalesce(p["kind"], F.lit("text")).alias("kind"),
            p["ref"].alias("ref"),
            _tokens(p).alias("tokens"),
        ),
    )
    return F.filter(numbered, lambda a: a["kind"] != "text")


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation, from rows of (conv_id, turn, role, parts).

    Returns conv_id, n_turns, formatted, attachments (with the turn's place in the
    conversation) and expanded_tokens, the sum over its attachments. Turns go by ``turn``, nulls first, then by role
    and text; repeated rows are repeated turns. A null role, part list or text is
    empty, an unknown kind of attachment counts one token, and an empty table
    gives no rows. Each turn is formatted before the rows of a conversation meet.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    parts = F.col("parts").cast(f"array<{PART_TYPE}>")
    turns = messages.select("conv_id", "turn", role.alias("role"), parts.alias("parts")).select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            F.concat(
                F.when(F.col("role") == LEARNED_ROLE, "<|loss|>").otherwise("<|turn|>"),
                escape(F.col("role")),
                F.lit("<|body|>"),
                flatten_parts(F.col("parts")),
                F.lit("<|end|>"),
            ).alias("body"),
            attachments(F.col("parts")).alias("attachments"),
        ).alias("t"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    listed = F.flatten(
        F.transform(
            "turns",
            lambda t, i: F.transform(
                t["attachments"],
                lambda a: F.struct(
                    (i + 1).alias("message"), a["part"].alias("part"), a["kind"].alias("kind"),
                    a["ref"].alias("ref"), a["tokens"].alias("tokens"),
                ),
            ),
        )
    )
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["body"]), "").alias("formatted"),
        listed.alias("attachments"),
    ).withColumn(
        "expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (learned, role, text)."""
    pieces = F.split(formatted, r"<\|end\|>", -1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "<|body|>", 1)
        return F.struct(
            piece.startswith("<|loss|>").alias("learned"),
            unescape(F.substring(head, len("<|turn|>") + 1, 1 << 30)).alias("role"),
            unescape(F.substring_index(piece, "<|body|>", -1)).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations of plain text turns (conv_id, turn, role, text) and
    reads the result back: digests of the turns and of the text under the loss mask."""
    messages = turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    messages = messages.withColumn(
        "parts",
        F.transform(
            "parts",
            lambda p: F.struct(
                p["kind"].alias("kind"), p["text"].alias("text"), F.lit(None).cast("string").alias("ref"),
                F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
                F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"),
            ),
        ),
    )
    read = format_chats(messages).withColumn("read", read_turns(F.col("formatted")))
    learned = F.array_join(
        F.transform(F.filter("read", lambda t: t["learned"]), lambda t: t["text"]), ""
    )
    whole = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("learned", learned).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "expanded_tokens",
    )
