"""Conversations as training text that a parser can take apart again.

A turn is written ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``,
another line feed. Each turn is parsed back at once; where that does not give the
turn again, because its text holds markers or what looks like an escape, the text
is escaped and tried anew. Escaping puts one more backslash between ``<`` and ``|``,
parsing takes one away, so every text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def rendered(role: Column, text: Column) -> Column:
    """One turn. Roles are written as in a URL, which leaves plain words as they are."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END + "\n"))


def parsed(formatted: Column) -> Column:
    """Turns of a formatted conversation, as an array of ``role`` and ``text``. A
    turn ends at the first end marker and begins after the last start marker before it."""
    parts = F.split(formatted, r"<\|im_end\|>\n?")
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.substring_index(part, START, -1))
    return F.transform(turns, lambda turn: F.struct(
        F.url_decode(F.substring_index(turn, "\n", 1)).alias("role"),
        unescaped(F.substring(turn, F.instr(turn, "\n") + 1, F.length(turn))).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text`` rows: the id,
    ``formatted`` text, and ``loss``, the first character (from 1) and length of every
    assistant text in it, in order, as written.

    Turns come in the order of ``turn``, equal ones by role and text, and repeated rows
    are repeated turns. A null role or text is empty, and a null turn comes first. Rows
    with a null id are one conversation. Other columns are not read.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                 F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = turns.withColumn("back", parsed(rendered(F.col("role"), F.col("text"))))
    same = (F.size("back") == 1) & (F.col("back")[0]["role"] == F.col("role")) & (F.col("back")[0]["text"] == F.col("text"))
    turns = turns.withColumn("written", F.when(same, F.col("text")).otherwise(escaped(F.col("text")))).drop("back")
    turns = turns.withColumn("whole", rendered(F.col("role"), F.col("written")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumns({
        "place": F.row_number().over(order),
        "end": F.sum(F.length("whole")).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    first = F.col("end") - F.length("written") - len(END + "\n") + 1
    loss = F.when(F.col("role") == "assistant", F.struct("place", first.alias("first"), F.length("written").alias("length")))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "whole"))), lambda t: t["whole"]), "").alias("formatted"),
        F.transform(F.array_sort(F.collect_list(loss)), lambda t: F.struct(t["first"].alias("first"), t["length"].alias("length"))).alias("loss"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation gives back when it is read: its turns and
    the text under the loss mask, as digests and lengths."""
    read = format_conversations(conversations).select(
        "conv_id", parsed(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(F.transform("loss", lambda span: unescaped(
            F.substring(F.col("formatted"), span["first"].cast("int"), span["length"]))), "").alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
