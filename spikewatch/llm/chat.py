"""Chat transcripts from event logs, rendered for training with a mask of what is learned.

A log holds what happened to each message of a conversation: streamed pieces
(``delta``), the whole text anew (``edit``), or a fresh start that further pieces
follow (``regenerate``). Events are folded by sequence number into the final text of
each message, and the messages of a conversation are joined in order. Everything
is a column expression.

A rendered turn is ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts, a
backslash breaks up these marks and those of other common templates, so a text
cannot pass for a turn, and removing one backslash per mark restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Marks of turns: their first character, backslashes if any, and what makes it a mark.
_MARK = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"

#: Roles whose texts are learned.
LEARNED = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def row_events(conversations: DataFrame) -> DataFrame:
    """Stored turns (``conv_id, turn, role, text``) as a log with one event for each row."""
    return conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.monotonically_increasing_id().alias("message"),
        F.lit(0).cast("long").alias("seq"),
        F.lit("edit").alias("action"),
        F.col("role").cast("string"),
        F.col("text").cast("string"),
    )


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log: ``conv_id, turn, message, role, text``.

    ``events`` has ``conv_id, turn, message, seq, action, role, text``; ``message``
    names a message within its conversation. A message's text is that of its last
    ``edit`` or ``regenerate`` and of every ``delta`` after it, by ``seq``. Its role and
    turn are the last ones given; later events without them change neither.

    A null ``seq`` comes before all others, a null ``action`` is an edit, and null texts
    are empty. Of edits with the same ``seq`` the text that sorts last counts, and deltas
    with the same ``seq`` follow them, sorted by text. An event stored twice counts once.
    """
    seq = F.coalesce(F.col("seq"), F.lit(-(2**63))).alias("seq")
    entry = F.struct(seq, F.coalesce("text", F.lit("")).alias("text"))
    is_delta = F.coalesce(F.col("action") == "delta", F.lit(False))

    def last_given(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct(seq, name)))[name].alias(name)

    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(F.when(is_delta, entry))).alias("deltas"),
        F.max(F.when(~is_delta, entry)).alias("last"),
        last_given("role"),
        last_given("turn"),
    )
    live = F.filter("deltas", lambda e: F.col("last").isNull() | (e["seq"] >= F.col("last.seq")))
    text = F.concat(F.coalesce("last.text", F.lit("")), F.array_join(F.transform(live, lambda e: e["text"]), ""))
    return folded.select("conv_id", "turn", "message", "role", text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learned``, the spans under the loss mask.

    Messages stand by turn, then by message, null turns last. Spans are
    ``(start, length)`` in code points of ``formatted``, in order. Null roles and
    texts count as empty; messages with a null ``conv_id`` form one conversation; an
    empty log gives no rows.
    """
    order = [F.col("turn").asc_nulls_last(), F.col("message").asc()]
    by_turn = Window.partitionBy("conv_id").orderBy(*order)
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = messages.select("conv_id", "turn", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    chars = (F.length("head") + F.length("body") + len(END)).cast("long")
    placed = turns.select(
        "conv_id",
        F.row_number().over(by_turn).alias("place"),
        (F.sum(chars).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)) - chars + F.length("head")).alias("start"),
        F.length("body").cast("long").alias("length"),
        F.coalesce(F.col("role").isin(*LEARNED), F.lit(False)).alias("learned"),
        F.concat("head", "body", F.lit(END)).alias("piece"),
    )
    turn = F.struct("place", "piece", "learned", "start", "length")
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))
        ).alias("learned"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of ``(role, text)``."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|text\|>", 2)
        return F.struct(
            unescape(F.substr(parts[0], F.lit(len(TURN) + 1))).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(pieces, turn)


def read_learned(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, as it was before rendering."""
    return F.array_join(
        F.transform(learned, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def chat_digests(rendered: DataFrame) -> DataFrame:
    """What can be read back from rendered conversations: turns, learned text and their SHA-256 digests."""
    turns = read_turns(F.col("formatted"))
    listed = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = read_learned(F.col("formatted"), F.col("learned"))
    return rendered.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
