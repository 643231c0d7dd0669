"""Chat training examples: every assistant turn becomes one, with all turns before it as context.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed. Control
strings inside texts and roles are escaped with a backslash after the ``<``, which ``read_turns`` takes
back, so no text can open or close a turn. Only the reply itself is trainable: ``loss_start`` and
``loss_end`` are its place in the example, in characters. A conversation that does not end with an
assistant turn gets one more example without a trainable part, so that its last turns are not lost.

Defined cases: a null text or role counts as empty; rows with equal turn numbers, or none, are ordered
by role and text; a null conversation id is one conversation; an empty table gives no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _write_role(role: Column) -> Column:
    """Roles end at a line feed, so their own line feeds are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples from rows of (conv_id, turn, role, text): conv_id, target, example, loss_start, loss_end."""
    written = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("row"),
    )
    conversations = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    opened = F.transform(
        "rows",
        lambda row: F.struct(
            F.concat(F.lit(START), _write_role(row["role"]), F.lit("\n")).alias("head"),
            escape(row["text"]).alias("body"),
            (row["role"] == "assistant").alias("reply"),
        ),
    )
    targets = conversations.select("conv_id", opened.alias("parts")).select(
        "conv_id", "parts", F.posexplode("parts").alias("target", "part")
    )
    before = F.array_join(
        F.transform(
            F.slice("parts", F.lit(1), F.col("target")),
            lambda part: F.concat(part["head"], part["body"], F.lit(END)),
        ),
        "",
    )
    return (
        targets.where("part.reply or target = size(parts) - 1")
        .select("conv_id", "target", "part", F.concat(before, "part.head").alias("context"))
        .select(
            "conv_id",
            "target",
            F.concat("context", "part.body", F.lit(END)).alias("example"),
            F.length("context").cast("long").alias("loss_start"),
            (F.length("context") + F.when(F.col("part.reply"), F.length("part.body")).otherwise(0))
            .cast("long")
            .alias("loss_end"),
        )
    )


def read_turns(example: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    marked = F.slice(F.split(example, r"<\|im_end\|>\n"), 1, F.size(F.split(example, r"<\|im_end\|>\n")) - 1)
    return F.transform(
        marked,
        lambda turn: F.struct(
            _read_role(F.substring_index(F.substring(turn, len(START) + 1, 2**31 - 1), "\n", 1)).alias("role"),
            unescape(
                F.substring(turn, F.locate("\n", turn) + F.lit(1), F.lit(2**31 - 1))
            ).alias("text"),
        ),
    )


def trained_text(example: Column, loss_start: Column, loss_end: Column) -> Column:
    """The text under the loss mask, with its escapes taken back."""
    return unescape(F.substring(example, loss_start.cast("int") + 1, (loss_end - loss_start).cast("int")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples alone: all its turns and all its trained text."""
    read = examples.select(
        "conv_id",
        "target",
        "example",
        F.struct(
            "target", trained_text(F.col("example"), F.col("loss_start"), F.col("loss_end")).alias("text")
        ).alias("trained"),
    )
    whole = read.groupBy("conv_id").agg(
        read_turns(F.max_by("example", "target")).alias("turns"),
        F.array_join(F.array_sort(F.collect_list("trained"))["text"], "").alias("trained"),
        F.sum(F.length("example")).alias("formatted_chars"),
    )
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
