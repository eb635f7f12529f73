"""Chat turns formatted as text with a loss mask, and read back.

A template names each role's mark and says which texts are learned from. A finite-state machine over
the roles checks the order of turns.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns look and which role may follow which ("" stands for the start)."""

    begin: str = "### "
    after_role: str = ": "
    end: str = "</turn>\n"
    names: Mapping[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}), "system": frozenset({"user"}),
            "user": frozenset({"assistant"}), "assistant": frozenset({"user"}),
        }
    )
    last: frozenset[str] = frozenset({"assistant"})

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        """Text segments and whether each is learned from. Only a text itself ever is, not its marks."""
        found = []
        for role, text in turns:
            found.append((self.begin + self._escaped(self.names.get(role, f"={role}"), 3) + self.after_role, False))
            found.append((self._escaped(text, 2), role in self.learned))
            found.append((self.end, False))
        return found

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """The roles and texts that `segments` was given, from the joined segments."""
        roles = {name: role for role, name in self.names.items()}
        found = []
        for turn in formatted.split(self.end)[:-1]:
            name, _, text = turn.removeprefix(self.begin).partition(self.after_role)
            name = self.unescaped(name)
            found.append((roles[name] if name in roles else name[1:], self.unescaped(text)))
        return found

    def _escaped(self, text: str, marks: int) -> str:
        """Replace the first character of the end, begin and role marks by a backslash and a digit, so that no text holds a mark."""
        text = text.replace("\\", "\\0")
        for code, mark in enumerate((self.end, self.begin, self.after_role)[:marks], 1):
            text = text.replace(mark[0], f"\\{code}")
        return text

    def unescaped(self, text: str) -> str:
        """A text as it was before it was formatted."""
        characters = "\\" + self.end[0] + self.begin[0] + self.after_role[0]
        return re.sub(r"\\(\d)", lambda match: characters[int(match[1])], text)

    def order_error(self, roles: list[str]) -> str | None:
        """The first turn that the state machine refuses, or None."""
        state = ""
        for i, role in enumerate(roles):
            if role not in self.follows.get(state, ()):
                return f"turn {i}: {role or 'no role'} after {state or 'start'}"
            state = role
        return None if state in self.last else f"ends with {state or 'no turn'}"


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) and order_error (null where turns are in order).

    `turns` needs conv_id, turn, role and text; other columns are ignored. Null roles and texts count
    as empty; a role that the template doesn't name keeps its own name. Equal turn numbers are ordered
    by role and text, null ones come first. Conversations out of order are formatted too, so that the
    caller decides. An empty table gives an empty table.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conversations = [[(t["role"], t["text"]) for t in turns] for turns in batch.column("turns").to_pylist()]
            segments = [[{"text": text, "loss": loss} for text, loss in template.segments(x)] for x in conversations]
            errors = [template.order_error([role for role, _ in x]) for x in conversations]
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "segments": pa.array(segments, kind), "order_error": pa.array(errors, pa.string())})

    return (
        turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .mapInArrow(write, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, segments array<struct<text:string,loss:boolean>>, order_error string")
    )


def read_conversations(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back: conv_id, turns (role, text), learned (texts under the loss mask), formatted."""
    template = template or ChatTemplate()
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("segments").to_pylist()
            joined = ["".join(x["text"] for x in row) for row in rows]
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"),
                "turns": pa.array([[{"role": role, "text": text} for role, text in template.turns(x)] for x in joined], kind),
                "learned": pa.array([[template.unescaped(x["text"]) for x in row if x["loss"]] for row in rows], pa.list_(pa.string())),
                "formatted": pa.array(joined, pa.string()),
            })

    return formatted.mapInArrow(
        read, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, turns array<struct<role:string,text:string>>, learned array<string>, formatted string"
    )
