"""Format conversations for supervised fine-tuning, in Spark expressions only.

Turns of a conversation are collected as structs and sorted; adjacent turns
of one role become one message; messages are concatenated:

    <|role|>text<|turn|>text<|end|><|role|>text<|end|>

``<|turn|>`` separates the turns of one message, so the original turns can be
read back.  A backslash escapes: it doubles itself and is put behind the
first character of every control string found in a text (this template's,
and the ``<s>`` and ``[INST]`` families that tokenizers may know), so no text
can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(CONTROL), F.lit("$0\\\\"))


def escape_role(role: Column) -> Column:
    """Roles also lose the two characters that end a role mark."""
    return F.regexp_replace(role, F.lit(r"[\\<\[|>]"), F.lit(r"\\$0"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"(?s)\\(.)"), F.lit("$1"))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, segments.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` cuts ``formatted`` into consecutive pieces with a flag
    ``loss``: true for the texts of ``learn_role``, false for everything else
    (marks, other roles).  Trainers tokenize the pieces in order and mask by
    the flag.

    Null roles and texts count as empty.  Turns with equal or null ``turn``
    are ordered by role and text, null turn numbers first; repeated rows are
    repeated turns.  A null conv_id is a conversation of its own.  A
    conversation must fit into one row, so into 2 GB.
    """
    t = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    t = t.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    at = F.sequence(F.lit(1), F.size("ts"))
    role = lambda i: F.element_at("ts", i)["role"]
    starts = F.filter(at, lambda i: F.when(i == 1, True).otherwise(role(i) != role(F.greatest(i - 1, F.lit(1)))))
    t = t.withColumn("starts", starts)
    # One message per run of turns with the same role.
    t = t.withColumn("messages", F.transform("starts", lambda s, k: F.struct(
        role(s).alias("role"),
        F.slice("ts", s, F.coalesce(F.get("starts", k + 1), F.size("ts") + 1) - s)["text"].alias("texts"))))
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    pieces = F.flatten(F.transform("messages", lambda m: F.concat(
        F.array(mark(F.concat(F.lit("<|"), escape_role(m["role"]), F.lit("|>")))),
        F.flatten(F.transform(m["texts"], lambda x, k: F.array(
            mark(F.when(k > 0, F.lit("<|turn|>")).otherwise(F.lit(""))),
            F.struct(escape(x).alias("text"), (m["role"] == learn_role).alias("loss"))))),
        F.array(mark(F.lit("<|end|>"))))))
    t = t.select("conv_id", pieces.alias("segments"))
    return t.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"),
                    F.filter("segments", lambda s: s["text"] != "").alias("segments"))


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation: array of (role, text)."""
    messages = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda m: m != "")
    head = lambda m: F.substring_index(m, "|>", 1)
    return F.flatten(F.transform(messages, lambda m: F.transform(
        F.split(F.substring(m, F.length(head(m)) + 3, F.length(m)), r"<\|turn\|>", -1),
        lambda x: F.struct(unescape(F.substring(head(m), F.lit(3), F.length(m))).alias("role"),
                           unescape(x).alias("text")))))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What was formatted, read back from the output of :func:`format_conversations`.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars and loss_sha256 (the unescaped text that the loss
    covers), formatted_chars.
    """
    loss = unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], ""))
    d = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("learned"))
    return d.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
               .cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
