"""Formats conversations as training examples, one for each reply of the assistant.

A turn is written ``<|role|>text<|end|>``.  Every assistant turn becomes an example of its own: all turns
before it are the context, and only its text is trained on.

The examples of a conversation share their beginnings.  ``prompt`` holds what the conversation adds since the
reply before, which is linear in its length, and ``context`` spells out the whole beginning.

A text that holds ``<|`` itself gets a backslash between the two characters; one with backslashes there
already gets one more.  All other text stays as it is, and :func:`unescaped` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, SHUT, END = "<|", "|>", "<|end|>"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``; NULL reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    return F.regexp_replace(escaped(role), r"\|(\\*)>", r"|$1\\>")


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(role, r"\|(\\*)\\>", "|$1>"))


def chat_examples(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """(id, example, context, prompt, reply): a row per assistant turn of each conversation.

    ``context`` is everything before the reply, the opening of its own turn included; ``prompt`` is the end
    of it, from the reply before on.  ``reply`` is the text to train on.  :data:`END` follows it.  Turns after
    the last reply form a last row whose ``reply`` is NULL; leave it out for training.

    NULL texts and roles read as empty, a NULL position comes first, and rows at one position are ordered by
    role and text, repeated ones included.  NULL keys form a conversation of their own.
    """
    rows = turns.select(F.col(key).alias("id"), F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"))
    by_turn = Window.partitionBy("id").orderBy("at", "role", "text")
    earlier = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    is_reply = F.col("role") == ASSISTANT
    rows = rows.select("id", F.row_number().over(by_turn).alias("n"),
                       F.coalesce(F.count(F.when(is_reply, 1)).over(earlier), F.lit(0)).alias("example"),
                       F.concat(F.lit(OPEN), _escaped_role(F.col("role")), F.lit(SHUT)).alias("opening"),
                       escaped(F.col("text")).alias("text"), is_reply.alias("is_reply"))
    written = F.when(F.col("is_reply"), F.col("opening")).otherwise(F.concat("opening", "text", F.lit(END)))
    parts = rows.groupBy("id", "example").agg(
        F.array_sort(F.collect_list(F.struct("n", written.alias("written")))).alias("parts"),
        F.max(F.when(F.col("is_reply"), F.col("text"))).alias("reply"))
    parts = parts.select("id", "example", F.array_join("parts.written", "").alias("prompt"), "reply")
    before = Window.partitionBy("id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("id", "example", F.concat(F.array_join(F.collect_list(_whole()).over(before), ""), "prompt").alias("context"),
                        "prompt", "reply")


def _whole() -> Column:
    """What an example adds to the conversation's text."""
    return F.concat("prompt", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    marked = F.filter(F.split(text, r"<\|"), lambda part, n: n % 2 == 1)  # every other mark is an end
    return F.transform(marked, lambda part: F.struct(
        _unescaped_role(F.substring_index(part, SHUT, 1)).alias("role"),
        unescaped(F.substring(part, F.locate(SHUT, part) + len(SHUT), F.length(part))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation: turns, trainable text and formatted length, read back from its :func:`chat_examples`.

    The last example holds the whole conversation: its context and its reply.  A digest covers all of
    that, so the text of one conversation has to fit into a row.
    """
    whole = F.concat("context", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    joined = examples.groupBy("id").agg(
        F.max_by(whole, "example").alias("text"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("examples"))
    read = joined.select("id", "text", read_turns(F.col("text")).alias("turns"),
                         F.array_join(F.transform("examples.reply", unescaped), "").alias("loss"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select("id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
