"""Chat transcripts from event logs.

A log holds one row per event: a new message, a streamed delta, an edit or a regeneration.
Events are partitioned by conversation and sorted, folded into the final messages, and rendered
with a template that marks turns. Everything after the one exchange by conversation stays in
that partitioning.

Template: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Control
strings inside a text get a backslash after their first character, one more than they had, so
they can't end a turn and are restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
# Strings that chat templates give a meaning, as first character and rest.
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"
# Kinds of event. All but a delta start their message's text anew.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"
# Characters of a role that would break its line or start a control string.
ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"), ("[", "%5B"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def _escape_role(role: Column) -> Column:
    for plain, escaped in ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(escaped))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, escaped in reversed(ROLE_ESCAPES):
        role = F.replace(role, F.lit(escaped), F.lit(plain))
    return role


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log with ``conv_id``, ``turn``, ``seq``, ``kind``, ``role``, ``text``.

    Within a turn, events apply in order of ``seq`` (ties: kind, role, text). A ``message`` opens
    a message, so a turn with two of them has two messages. A ``delta`` appends to the latest
    message, an ``edit`` replaces its text, and a ``regenerate`` discards it in favour of its own
    text and what follows. A turn without an opening event is a message all the same. The first
    role given counts.

    Null texts and roles are empty. Nulls sort first and null ids form one conversation.
    Repeated rows are separate events. Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_first(),
        F.col("seq").asc_nulls_first(),
        F.when(F.col("kind") == MESSAGE, 0).otherwise(1),
        "kind", "role", "text",
    )
    # Counted row by row: without a frame, equal rows would count together and share a number.
    opened = F.sum(F.when(F.col("kind") == MESSAGE, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = events.select("conv_id", "turn", "seq", "kind", "role", "text").withColumns(
        {"n": F.row_number().over(order), "opened": opened}
    )
    text = F.coalesce("text", F.lit(""))
    messages = numbered.groupBy("conv_id", "turn", "opened").agg(
        F.min("n").alias("n"),
        F.coalesce(F.min_by("role", F.when(F.col("role").isNotNull(), F.col("n"))), F.lit("")).alias("role"),
        F.max(F.when(F.col("kind") != DELTA, F.col("n"))).alias("reset"),
        F.collect_list(F.struct("n", text.alias("text"))).alias("parts"),
    )
    valid = F.filter(F.array_sort("parts"), lambda p: p["n"] >= F.coalesce("reset", F.lit(0)))
    joined = F.array_join(F.transform(valid, lambda p: p["text"]), "")
    return messages.select("conv_id", "n", "role", joined.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One transcript per conversation from messages (``conv_id``, ``n``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start and length, in characters, of
    every assistant text in ``formatted``, in order.
    """
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    pieces = messages.select(
        "conv_id", "n", (F.col("role") == "assistant").alias("loss"), head.alias("head"), escape(F.col("text")).alias("body")
    ).withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    span = F.struct(
        (F.col("at") + F.length("head")).cast("int").alias("start"), F.length("body").alias("length")
    )
    turns = placed.groupBy("conv_id").agg(
        F.collect_list(F.struct("n", "piece")).alias("pieces"),
        F.collect_list(F.when(F.col("loss"), span)).alias("spans"),
    )
    return turns.select(
        "conv_id",
        F.array_join(F.transform(F.array_sort("pieces"), lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort("spans").alias("loss_spans"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """Fold a log and render its conversations. An empty log gives no rows."""
    return render(fold_events(events))


def parse_turns(formatted: Column) -> Column:
    """Roles and texts read back from a transcript, as an array of structs."""
    # The first element is what stands before the first turn: nothing.
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        rest = F.length(piece) - F.length(role) - 1 - len(END) - 1
        text = F.substring(piece, F.length(role) + 2, rest)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(marked, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the pieces."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )
