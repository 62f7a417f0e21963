"""Turn conversations into training text with a loss flag for every segment.

A template says how turns are marked, which role may follow which, and whose
text is trained on. Strings that a tokenizer would read as control marks are
escaped inside texts, so the formatted text can be read back exactly.

Conversations are streamed turn by turn in order, so a task holds one turn at a
time, however long a conversation is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    A turn is ``turn`` + role + ``text`` + its text + ``end``. ``follows`` gives
    for each role those that may come before it; an empty string stands for the
    beginning. Every string in ``controls`` is escaped by a backslash after its
    first character.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "system": ("",), "user": ("", "system", "assistant"), "assistant": ("user",)})
    trained: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first = {c[0] for c in self.controls}
        if any("\\" in c or len(c) < 2 or first & set(c[1:]) for c in self.controls):
            raise ValueError("a control string needs two characters, no backslash, and its first character only once")
        if not all(m.startswith(self.controls) for m in (self.turn, self.text, self.end)):
            raise ValueError("every mark must begin with a control string")

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        first = "".join(re.escape(c) for c in sorted({c[0] for c in self.controls}))
        rest = "|".join(re.escape(c[1:]) for c in self.controls)
        return re.compile(rf"([{first}]\\*)(?={rest})"), re.compile(rf"([{first}]\\*)\\(?={rest})")

    def escape(self, text: str) -> str:
        return self._patterns[0].sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub(r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The marks before a text, the text and the mark after it, each with its loss flag."""
        return [(f"{self.turn}{self.escape(role)}{self.text}", False), (self.escape(text), role in self.trained), (self.end, False)]

    def read_turn(self, text: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, found = text[len(self.turn):-len(self.end)].split(self.text, 1)
        return self.unescape(role), self.unescape(found)


SEGMENTS = "conv_id long, position long, segments array<struct<text:string,loss:boolean>>, valid boolean"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn with its text segments and their loss flags.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. The rows of a conversation come together and in order, and
    ``position`` counts them from 0. Null roles and texts count as empty. Equal
    turn numbers are ordered by role, then text, and repeated rows are turns of
    their own. Rows without ``conv_id`` form one conversation. ``valid`` is true
    as long as the roles of the conversation have followed the template's order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, started, before, position, valid = None, False, "", 0, True
        for b in batches:
            out = []
            for conv, role, text in zip(*(b.column(i).to_pylist() for i in (0, 2, 3))):
                if not started or conv != key:
                    key, started, before, position, valid = conv, True, "", 0, True
                valid = valid and before in template.follows.get(role, ())
                found = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                out.append((conv, position, found, valid))
                before, position = role, position + 1
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], ["conv_id", "position", "segments", "valid"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, SEGMENTS))
