"""Training examples from conversations: one per assistant reply, with all turns before it as context.

An example is the text of a conversation up to a reply, and the place of that
reply, the only part a model learns from.  Replies in the context are not
trained again, so each reply counts once, however long the conversation is.

A text starts with ``<s>``.  Turns of the assistant end with ``</s>``; any other
turn stands between ``[INST]`` and ``[/INST]`` and begins with its role and a
line feed.  The same strings inside a message get a backslash after their first
character (one more, if they have some), which reading back takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, REPLY_END, OPEN, CLOSE = "<s>", "</s>", "[INST]", "[/INST]"
REPLY_ROLE = "assistant"
LONGEST = (1 << 31) - 1
# What makes a marker, after its first character and any backslashes.
MARKER_REST = r"(?=/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """A message without any marker of the template."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARKER_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + MARKER_REST, "$1$2")


def training_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """``conv_id, example, text, reply_start, reply_chars``: one row per assistant turn.

    ``example`` numbers the turn that the row ends with, from 1.  The reply is
    the ``reply_chars`` characters of ``text`` from character ``reply_start``
    (from 1); everything else is context.  A conversation that ends with
    another role has one more row, which holds all its turns and no reply
    (``reply_chars`` is null), so no message is lost.

    Turns follow ``turn_col``; equal or missing numbers come in the order of
    role and text, missing ones first, and repeated rows are turns of their own.
    Null texts and roles count as empty, and rows without a conversation id
    form one conversation.  Other columns are ignored.  A conversation is
    gathered in one row, and as each reply repeats its context, its examples
    take space with the square of its length.
    """
    role, text = F.coalesce(F.col(role_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    message = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), escape(text).alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(message)).alias("_turns"))
    is_reply = lambda t: t["role"] == REPLY_ROLE
    piece = lambda t: F.when(is_reply(t), F.concat(t["text"], F.lit(REPLY_END))).otherwise(
        F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n"), t["text"], F.lit(CLOSE)))
    chars = F.transform("_turns", lambda t: F.when(is_reply(t), F.length(t["text"])))
    pieces = talks.select("conv_id", F.transform("_turns", piece).alias("_pieces"), chars.alias("_chars"))
    ends = F.filter(F.transform("_chars", lambda n, i: F.when(n.isNotNull() | (i == F.size("_chars") - 1),
                                                              F.struct((i + 1).alias("example"), n.alias("reply_chars")))),
                    lambda x: x.isNotNull())
    rows = pieces.select("conv_id", "_pieces", F.inline(ends))
    whole = F.concat(F.lit(START), F.array_join(F.slice("_pieces", F.lit(1), F.col("example")), ""))
    start = F.length("text") - F.col("reply_chars") - len(REPLY_END) + 1
    return rows.select("conv_id", "example", whole.alias("text"), "reply_chars").select(
        "conv_id", "example", "text", start.alias("reply_start"), "reply_chars")


def messages(text: Column) -> Column:
    """The messages of an example's text, as ``array<struct<role, text>>``."""
    parts = F.split(F.substring(text, len(START) + 1, LONGEST), r"</s>|\[/INST\]")
    parts = F.slice(parts, 1, F.size(parts) - 1)
    given = lambda p: p.startswith(OPEN)
    role = lambda p: F.url_decode(F.substring_index(F.substring(p, len(OPEN) + 1, LONGEST), "\n", 1))
    message = lambda p: F.substring(p, F.instr(p, "\n") + 1, F.lit(LONGEST))
    return F.transform(parts, lambda p: F.struct(
        F.when(given(p), role(p)).otherwise(REPLY_ROLE).alias("role"),
        unescape(F.when(given(p), message(p)).otherwise(p)).alias("text")))


def read_conversations(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: ``conv_id, turns, loss_text, formatted_chars``.

    ``turns`` are the messages of its longest example, ``loss_text`` all its
    replies in order, as written by the assistant.
    """
    reply = unescape(F.expr("substring(text, reply_start, reply_chars)"))
    found = examples.select("conv_id", "example", "text", F.when(F.col("reply_chars").isNotNull(), reply).alias("reply"))
    return found.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("_longest"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("_replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ).select("conv_id", messages(F.col("_longest")).alias("turns"),
             F.array_join(F.transform("_replies", lambda r: r["reply"]), "").alias("loss_text"), "formatted_chars")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples and read them back: sizes and SHA-256 sums of each.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` all text that is trained on.
    """
    back = read_conversations(training_examples(turns))
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
