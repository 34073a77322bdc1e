"""Formatting conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: all preceding turns are its context, and only that
reply is trained on. Marks around each turn tell who speaks; where a text holds such a mark itself,
a backslash goes in after the mark's first character (one more, if some are there), and reading
takes it out again. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
# Marks before and after a turn by its role.
MARKS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
# Turns of any other role name it: before the role, between role and text, and after the text.
OTHER = ("[ROLE]", "[SAYS]", "[/ROLE]")

# All marks, with <s> for the start of a text, by their first characters.
_MARK_ENDS = r"(?<=<)({0})(?=\\*/?s>)|(?<=\[)({0})(?=\\*(?:/?(?:SYSTEM_PROMPT|INST|ROLE)|SAYS)\])"
_WHOLE_TURN = (
    r"(?s)\[SYSTEM_PROMPT\].*?\[/SYSTEM_PROMPT\]|\[INST\].*?\[/INST\]|\[ROLE\].*?\[/ROLE\]|.*?</s>"
)


def escape(text: Column) -> Column:
    """Text in which no mark is left."""
    return F.regexp_replace(text, _MARK_ENDS.format(""), r"\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _MARK_ENDS.format(r"\\"), "")


def _marked(role: Column, text: Column) -> Column:
    """A turn between its marks."""
    before, between, after = map(F.lit, OTHER)
    turn = F.concat(before, escape(role), between, escape(text), after)
    for name, (start, end) in MARKS.items():
        turn = F.when(role == name, F.concat(F.lit(start), escape(text), F.lit(end))).otherwise(turn)
    return turn


def format_replies(conversations: DataFrame) -> DataFrame:
    """One example for each reply, and one without a reply for turns after the last (or for all, if
    there is none), so that the examples hold every turn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returned are ``conv_id``,
    ``example`` (how many turns it holds), ``text``, the code points ``[loss_start, loss_end)`` of
    its reply (both null without one), and ``is_last`` for a conversation's longest example.

    A null text or role counts as empty. Turns are ordered by ``turn`` (null first), then role and
    text; repeated rows are turns each. Rows without a ``conv_id`` belong to no conversation and
    take no part. An example holds its whole context, so a conversation's output grows with the
    square of its turns, one example at a time; a very long text stays whole.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), _marked(role, text).alias("marked")
        ).alias("said"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    size = F.size("said")
    is_reply = lambda turn, i: (turn["role"] == REPLY_ROLE) | (i == size - 1)
    ends = F.filter(F.transform("said", lambda turn, i: F.when(is_reply(turn, i), i + 1)), lambda end: end.isNotNull())
    examples = whole.select("conv_id", F.col("said.marked").alias("marked"), F.col("said.role").alias("roles"), F.explode(ends).alias("example"))
    context = F.array_join(F.slice("marked", 1, F.col("example") - 1), "")
    last = F.element_at("marked", F.col("example"))
    replies = F.element_at("roles", F.col("example")) == REPLY_ROLE
    start, end = (F.length(F.lit(mark)) for mark in MARKS[REPLY_ROLE])
    formatted = examples.select(
        "conv_id", "example", (F.col("example") == F.size("marked")).alias("is_last"),
        context.alias("context"), last.alias("final"), replies.alias("replies"),
    )
    return formatted.select(
        "conv_id",
        "example",
        F.concat("context", "final").alias("text"),
        F.when(F.col("replies"), F.length("context") + start).cast("long").alias("loss_start"),
        F.when(F.col("replies"), F.length("context") + F.length("final") - end).cast("long").alias("loss_end"),
        "is_last",
    )


def trained_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """The reply that an example trains on, as it was said; null without one."""
    return unescape(F.substring(text, loss_start.cast("int") + 1, (loss_end - loss_start).cast("int")))


def read_turns(text: Column) -> Column:
    """An example's turns: an array of ``role`` and ``text`` as they were before formatting."""

    def inner(turn: Column, start: str, end: str) -> Column:
        return F.substring(turn, F.lit(len(start) + 1), F.length(turn) - len(start) - len(end))

    def read(turn: Column) -> Column:
        before, between, after = OTHER
        named = inner(turn, before, after)
        said = F.struct(
            unescape(F.substring_index(named, between, 1)).alias("role"), unescape(F.substring_index(named, between, -1)).alias("text")
        )
        found = F.when(turn.startswith(before), said)
        for role, (start, end) in sorted(MARKS.items(), key=lambda item: item[1][0] == ""):
            found = found.when(turn.startswith(start), F.struct(F.lit(role).alias("role"), unescape(inner(turn, start, end)).alias("text")))
        return found

    return F.transform(F.regexp_extract_all(text, F.lit(_WHOLE_TURN), F.lit(0)), read)


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: their turns, and all text that is trained on."""
    examples = format_replies(conversations)
    turns = F.when(F.col("is_last"), read_turns(F.col("text")))
    read = examples.select(
        "conv_id", "example", F.length("text").alias("chars"),
        trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("reply"), turns.alias("turns"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read.select(
        "conv_id", "example", "chars", "reply", F.size("turns").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256")
    )
    by_conversation = read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    trained = by_conversation.withColumn("trained", F.array_join("replies.reply", ""))
    return trained.select(
        "conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
