"""Chat formatting with one training example for every assistant turn.

Each example holds all turns before one assistant turn as context, and only
that reply is trainable. Control strings inside texts are escaped, so texts
can be read back exactly. Everything runs as built-in Spark functions.

Template of a turn: ``### role: text</turn>`` and a line feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Characters that control strings are made of, and what stands for them inside a text.
ESCAPES = [("\\", "\\s"), ("#", "\\h"), ("<", "\\l"), (":", "\\c")]


def escape(text: Column) -> Column:
    """Replace the characters of control strings; ``unescape`` undoes it. The backslash goes first."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def expand_replies(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Returns ``conv_id``, ``example`` (from 0), ``formatted``, and the trainable part of
    it as ``loss_start`` (characters from 0) and ``loss_length``. Turns after the last
    assistant turn, or a conversation without one, give a last example in which
    nothing is trainable, so the final example always holds the whole conversation.

    Turns are ordered by ``turn``, then role and text; repeated rows stay repeated. A null
    role or text counts as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. A conversation is formatted within one row.
    """
    said = turns.select(
        F.col("conv_id").alias("conv_id"), F.col("turn").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    said = said.select("conv_id", F.struct(
        "turn", "role", "text",
        F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)).alias("head"), escape(F.col("text")).alias("body")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    targets = F.filter(F.sequence(F.lit(1), F.size("said")), lambda i: (F.get("said", i - 1)["role"] == "assistant") | (i == F.size("said")))
    at = F.get("said", F.col("last") - 1)
    trainable = at["role"] == "assistant"
    before = F.array_join(F.transform(F.slice("said", 1, F.col("last") - 1), lambda s: F.concat(s["head"], s["body"], F.lit(TURN_END))), "")
    return (whole.select("conv_id", "said", F.posexplode(targets).alias("example", "last"))
            .select("conv_id", "example", F.concat(before, at["head"]).alias("prompt"), at["body"].alias("body"), trainable.alias("trainable"))
            .select("conv_id", "example", F.concat("prompt", "body", F.lit(TURN_END)).alias("formatted"),
                    F.length("prompt").alias("loss_start"), F.when(F.col("trainable"), F.length("body")).otherwise(0).alias("loss_length")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, TURN_END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.substring_index(F.substr(piece, F.lit(len(TURN_START) + 1)), ROLE_END, 1)).alias("role"),
        unescape(F.substr(piece, F.instr(piece, ROLE_END) + len(ROLE_END))).alias("text")))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Read formatted examples back and summarise each conversation, to verify an export.

    Per ``conv_id``: the number of turns and a digest of them, the trainable text's
    length and digest, and the characters of all examples.
    """
    trained = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    by_conversation = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    loss = F.array_join(F.transform("trained", lambda t: t["text"]), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (by_conversation.select("conv_id", read_turns(F.col("longest")).alias("turns"), loss.alias("loss"), "formatted_chars")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
