"""Conversations as training texts that can be read back exactly.

Every turn is put between the control strings of its role. A turn's rendering is
parsed again and compared with its source; a turn that comes back differently
holds control strings of its own, which are then escaped. The whole conversation
is parsed and compared once more before it is returned, so a training text always
gives back the turns it was made from. Everything is a Spark expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.storage import saved

#: Control strings before and after a turn's text, by role.
MARKS = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
#: Control strings around the name of any other role; its text ends like an assistant's.
NAME, NAME_END, END = "[ROLE]", "[/ROLE]", "</s>"

_CONTROLS = [m for marks in MARKS.values() for m in marks if m] + [NAME, NAME_END]
_INNER = "|".join(re.escape(c[1:]) for c in _CONTROLS)
_OPENINGS = "|".join(re.escape(before) for before, _ in MARKS.values() if before)
# One turn: what opens it, its text, and the next control string, whichever it is.
_TURN = rf"(?s)({_OPENINGS}|{re.escape(NAME)}.*?{re.escape(NAME_END)}|)(.*?)([<\[](?:{_INNER}))"


def escaped(text: Column) -> Column:
    """``text`` with a backslash after the first character of each control string.
    Strings that look escaped already get one more, so nothing is lost."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_INNER}))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_INNER}))", "$1$2")


def _by_role(role: Column, side: int, other: Column) -> Column:
    for name, marks in MARKS.items():
        other = F.when(role == name, F.lit(marks[side])).otherwise(other)
    return other


def parsed(text: Column) -> Column:
    """Roles and texts of a formatted conversation, in order. A turn that opens and
    closes in a way no role does has a NULL role."""
    def turn(piece: Column) -> Column:
        opening, closing = piece["opening"], piece["closing"]
        role = F.when(opening.startswith(NAME) & (closing == END),
                      unescaped(F.substring(opening, F.lit(len(NAME) + 1), F.length(opening) - len(NAME + NAME_END))))
        for name, marks in MARKS.items():
            role = F.when((opening == marks[0]) & (closing == marks[1]), F.lit(name)).otherwise(role)
        return F.struct(role.alias("role"), unescaped(piece["text"]).alias("text"))

    groups = [F.regexp_extract_all(text, F.lit(_TURN), F.lit(g)).alias(n) for g, n in enumerate(("opening", "text", "closing"), 1)]
    return F.transform(F.arrays_zip(*groups), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``).

    Returns ``conv_id``; ``n_turns``; ``text``, the formatted conversation; and
    ``loss``, the places (``start`` from 0, ``length``, in characters of ``text``)
    of all assistant texts, on which a model is trained. Turns are ordered by
    ``turn``, NULL first, and by role and text where it is repeated; repeated rows
    are repeated turns. NULL roles and texts count as empty. Rows without a conv_id
    make up one conversation. A conversation is one text and must fit into a task.
    """
    shown = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("opening", _by_role(F.col("role"), 0, F.concat(F.lit(NAME), escaped(F.col("role")), F.lit(NAME_END))))
             .withColumn("closing", _by_role(F.col("role"), 1, F.lit(END))))
    back = parsed(F.concat("opening", "text", "closing"))
    shown = shown.withColumn("shown", F.when(back == F.array(F.struct("role", "text")), F.col("text")).otherwise(escaped(F.col("text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length("opening") + F.length("shown") + F.length("closing")
    placed = (shown.withColumn("at", F.row_number().over(order))
              .withColumn("start", F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size + F.length("opening")))
    whole = (placed.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("at", "role", "text", "start", F.length("shown").cast("long").alias("length"),
                                                       F.concat("opening", "shown", "closing").alias("piece")))).alias("turns"))
             .select("conv_id", "turns", F.array_join("turns.piece", "").alias("formatted")))
    source = F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    loss = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["start"], t["length"]))
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.when(parsed(F.col("formatted")) == source, F.col("formatted"))
                        .otherwise(F.raise_error(F.lit("a formatted conversation differs from its source"))).alias("text"),
                        loss.alias("loss"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the stored training texts of ``turns`` give back.

    The texts are written and read again. Returns ``conv_id``; ``n_turns``;
    ``turns_sha256`` over role and text of each recovered turn, a line break after
    each; ``loss_chars`` and ``loss_sha256`` of the texts under the loss places,
    joined; ``formatted_chars``, the length of the training text.
    """
    stored = saved(format_conversations(turns), "conversations")
    lines = F.transform(parsed(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    under = F.transform("loss", lambda p: unescaped(F.substring("text", (p["start"] + 1).cast("int"), p["length"].cast("int"))))
    return (stored.select("conv_id", "text", F.array_join(lines, "").alias("lines"), F.array_join(under, "").alias("under"), F.size(lines).alias("n"))
            .select("conv_id", F.col("n").cast("long").alias("n_turns"), F.sha2(F.encode("lines", "UTF-8"), 256).alias("turns_sha256"),
                    F.length("under").cast("long").alias("loss_chars"), F.sha2(F.encode("under", "UTF-8"), 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))
