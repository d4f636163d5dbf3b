"""Chat transcripts from event logs, and their rendering for training.

Chat services log events, not transcripts: text arrives in deltas, users edit
messages, and answers are generated anew.  ``fold_events`` rebuilds the final
messages of each conversation and ``render`` writes them in a chat template
together with a loss mask.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break in a role, which ends at the first real one.
BREAK = "<|n|>"


def escape(text: Column) -> Column:
    r"""Makes control strings harmless: each ``<`` before a bar, or before backslashes and a bar, gets a backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Takes back :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    r"""The final messages of each conversation, as (conv_id, message, role, text).

    ``events`` has conv_id, seq (order of the log), kind, message (place in the
    conversation), role and text.  Kinds:

    * ``delta`` adds text to the end of a message;
    * ``edit`` replaces a message's text;
    * ``regenerate`` empties a message, whose new text follows in deltas.

    Any later event wins over earlier ones of its message.  Null text is empty, a null role is
    empty text, and the last role given to a message holds.  Events that share a seq are
    taken by kind, then text.  Events of other kinds, or without a conversation or
    message, are ignored.  Only the events of one message are ever brought
    together here, however long the conversation.
    """
    known = events.where(F.col("kind").isin("delta", "edit", "regenerate") & F.col("conv_id").isNotNull() & F.col("message").isNotNull())
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))))
    folded = known.groupBy("conv_id", "message").agg(log.alias("log"))
    # What counts begins with the last event that replaced the text.
    reset = F.greatest(F.lit(1), F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(0))))
    kept = F.slice("log", reset, F.size("log"))
    text = F.array_join(F.transform(kept, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "")
    return folded.select("conv_id", "message", F.element_at("log", -1)["role"].alias("role"), text.alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    r"""Writes each conversation in the template, as (conv_id, formatted, segments).

    A message becomes ``<|im_start|>role\ntext<|im_end|>\n`` with control strings in role and
    text escaped.  ``segments`` cuts ``formatted`` into pieces of (text, loss); loss
    is true for exactly the texts of ``trained_role``.  Null roles and texts are empty.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    loss = F.coalesce(F.col("role") == trained_role, F.lit(False))
    pieces = F.array(*[
        F.struct(piece.alias("text"), flag.alias("loss"))
        for piece, flag in ((F.concat(F.lit(START), F.replace(role, F.lit("\n"), F.lit(BREAK)), F.lit("\n")), F.lit(False)), (text, loss), (F.lit(f"{END}\n"), F.lit(False)))
    ])
    grouped = messages.select("conv_id", "message", pieces.alias("pieces")).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "pieces"))).alias("turns"))
    segments = grouped.select("conv_id", F.flatten(F.transform("turns", lambda t: t["pieces"])).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_back(rendered: DataFrame) -> DataFrame:
    """Parses rendered conversations: adds ``turns`` (role and text of each message) and ``loss_text`` (all text under the loss mask)."""
    messages = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda m: m != "")
    header = len(START) + 1

    def turn(m: Column) -> Column:
        line = F.instr(m, "\n")
        role = F.replace(F.substring(m, F.lit(header), line - header), F.lit(BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(m, line + 1, F.char_length(m))).alias("text"))

    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return rendered.withColumns({"turns": F.transform(messages, turn), "loss_text": F.array_join(loss, "")})
