"""Format conversations for training by a declarative template.

A template names the control strings around a turn, the roles that may follow each other, and the
roles whose text counts for the loss.  `format_conversations` walks each conversation through the
role order as a finite-state machine and emits its segments: control strings and texts, each with
a flag that tells whether the loss covers it.  The segments joined are the training text.

A text that holds a control string must not act as one.  A backslash is put after the first
character of every control string in it, and backslashes are doubled, so the texts can be read
back exactly; `turns_of` and `loss_text` do so.

Null roles and texts count as empty.  Turns are ordered by number, null last, then by role and text;
repeated rows are turns of their own.  Conversations that break the role order are formatted like
others and marked with the place of their first wrong turn.  A null conversation id is an id.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from exportsync.llm.frames import column


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: `start` role `middle` text `end`.

    `follows` gives the roles that may come after each role, with "" for the start.  `reserved` are
    control strings of the tokenizer that must not appear in texts either.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    loss_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def __post_init__(self) -> None:
        marks = (self.start, self.middle, self.end)
        if len(set(marks)) < 3 or any(len(x) < 2 or "\\" in x for x in marks + self.reserved):
            raise ValueError("control strings must differ, have two characters and no backslash")
        for a in marks:
            for b in marks:
                if any(a.endswith(b[:i]) for i in range(1, len(b))) or (a != b and a in b):
                    raise ValueError(f"{a!r} and {b!r} overlap, so texts could not be read back")

    def escape(self, text: Column) -> Column:
        strings = "|".join(map(re.escape, (self.start, self.middle, self.end, *self.reserved)))
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(doubled, f"(?s)(?={strings})(.)", r"$1\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.?)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), *, id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A row for each conversation: `id`, `segments` (text and loss flag) and `wrong_turn`.

    `wrong_turn` is the place, from 0, of the first turn whose role may not stand there, else null.
    """
    said = [F.coalesce(column(turns, c), F.lit("")) for c in (role, text)]
    rows = turns.select(column(turns, id).alias(id), F.struct(
        column(turns, turn).isNull().alias("last"), column(turns, turn).alias("turn"),
        said[0].alias("role"), said[1].alias("text")).alias("said"))

    def segments(x: Column) -> Column:
        parts = [(F.concat(F.lit(template.start), template.escape(x.role), F.lit(template.middle)), F.lit(False)),
                 (template.escape(x.text), x.role.isin(*template.loss_roles)), (F.lit(template.end), F.lit(False))]
        return F.array(*[F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts])

    def step(state: Column, x: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed = allowed | ((state.role == before) & x.role.isin(*after))
        wrong = F.coalesce(state.wrong, F.when(~allowed, state.place))
        return F.struct(x.role.alias("role"), (state.place + 1).alias("place"), wrong.alias("wrong"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("wrong"))
    return rows.groupBy(id).agg(F.array_sort(F.collect_list("said")).alias("turns")).select(
        id, F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", start, step).wrong.alias("wrong_turn"))


def formatted(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda x: x.text), "")


def turns_of(formatted_text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Role and text of each turn, read back from the training text."""
    split = F.split(formatted_text, re.escape(template.end), -1)
    turns = F.slice(split, F.lit(1), F.size(split) - 1)

    def turn(x: Column) -> Column:
        parts = F.split(F.substr(x, F.lit(len(template.start) + 1)), re.escape(template.middle), 2)
        return F.struct(template.unescape(parts[0]).alias("role"), template.unescape(parts[1]).alias("text"))

    return F.transform(turns, turn)


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that the loss covers, read back from the segments."""
    covered = F.filter(segments, lambda x: x.loss)
    return F.array_join(F.transform(covered, lambda x: template.unescape(x.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what the training text and its loss mask hold."""
    made = format_conversations(turns).withColumn("formatted", formatted(F.col("segments")))
    read = made.select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "wrong_turn")
    said = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars", F.col("wrong_turn").isNull().alias("valid"), "wrong_turn")
