"""Conversations of any known layout as training text with a loss mask.

Data sets store conversations in different layouts: a prompt with its completion, an
instruction with its output, a list of messages.  A record's fingerprint is the hash
of the nested field paths that have values in it.  It selects one of the mappings
declared in ``LAYOUTS``, which gives the turns in canonical form (role, text); fields
that no layout knows have no part in it.

The turns are written with a template whose control strings mark their borders.
Where a text itself holds such a string, a backslash goes behind its first character,
so a text can neither end its turn nor start another, and reading returns it as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"
TURN, SAYS, END = "[INST]", "[/INST]", "</s>"  # a turn is TURN role SAYS text END
LEARNT = "assistant"
# Control strings of common chat templates, as a pattern: their first character, then
# the rest as a look-ahead.  No rest starts with a character that is escaped itself.
_CONTROL = r"[<\[](?=/?s>|/?INST\]|\|[A-Za-z_]+\|>)"


@dataclass(frozen=True)
class Fields:
    """One field per turn, each with the role that speaks in it."""

    roles: tuple[tuple[str, str], ...]

    def paths(self) -> list[str]:
        return [field for field, _ in self.roles]

    def turns(self, record: Column) -> Column:
        return F.array(*[F.struct(F.lit(role).alias("role"), record[field].alias("text")) for field, role in self.roles])


@dataclass(frozen=True)
class Messages:
    """A list of messages; ``names`` are roles that the layout calls otherwise."""

    field: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        return [f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def turn(message: Column) -> Column:
            role = message[self.role]
            for theirs, ours in self.names:
                role = F.when(message[self.role] == theirs, ours).otherwise(role)
            return F.struct(F.coalesce(role, F.lit("")).alias("role"),
                            F.coalesce(message[self.text], F.lit("")).alias("text"))
        return F.transform(record[self.field], turn)


LAYOUTS = (
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    Fields((("prompt", "user"), ("completion", "assistant"))),
    Fields((("prompt", "user"), ("response", "assistant"))),
    Fields((("system", "system"), ("prompt", "user"), ("completion", "assistant"))),
    Fields((("system", "system"), ("prompt", "user"), ("response", "assistant"))),
    Fields((("instruction", "user"), ("output", "assistant"))),
    Fields((("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)


def record_schema() -> str:
    """Every field that a layout reads, as a schema for records in JSON."""
    plain = {f: None for layout in LAYOUTS if isinstance(layout, Fields) for f in layout.paths()}
    lists = [f"{m.field} array<struct<`{m.role}` string, `{m.text}` string>>" for m in LAYOUTS if isinstance(m, Messages)]
    return ", ".join([*[f"{f} string" for f in plain], *lists])


def _hashed(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def fingerprint(record: Column) -> Column:
    """The hash of the field paths of ``record`` (of ``record_schema``) that have a
    value.  A list counts with all fields of its messages, so that a message without
    a role or text doesn't change the layout."""
    present = {}
    for layout in LAYOUTS:
        for path in layout.paths():
            field = path.split("[")[0]
            present[path] = F.when(record[field].isNotNull(), F.lit(path))
    return _hashed(F.array_compact(F.array(*present.values())))


def canonical_turns(record: Column) -> Column:
    """The turns of ``record`` by the mapping that its fingerprint selects; null for a
    layout that isn't declared."""
    seen = fingerprint(record)
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(LAYOUTS):
        declared = _hashed(F.array(*[F.lit(p) for p in layout.paths()]))
        turns = F.when(seen == declared, layout.turns(record)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\|{_CONTROL}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(records: DataFrame) -> DataFrame:
    """conv_id and ``pieces`` of each conversation: stretches of its formatted text,
    which joined give the whole, each with ``learnt``: does the loss cover it?

    ``records`` has conv_id and ``record``, a JSON object.  Each row is one
    conversation, repeated rows too, and is handled as a whole.  A record that is no
    JSON object or has no declared layout gives null pieces, one without messages
    gives none.  Missing roles and texts are empty.  Other columns are ignored."""
    parsed = records.select(records["conv_id"].alias("conv_id"),
                            F.from_json(records["record"], record_schema()).alias("record"))
    turns = parsed.select("conv_id", canonical_turns(F.col("record")).alias("turns"))

    def pieces(turn: Column) -> Column:
        def piece(text: Column, learnt: Column) -> Column:
            return F.struct(text.alias("text"), learnt.alias("learnt"))
        return F.array(piece(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS)), F.lit(False)),
                       piece(escape(turn["text"]), turn["role"] == LEARNT),
                       piece(F.lit(END), F.lit(False)))
    return turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted text."""
    def turn(part: Column) -> Column:
        says = F.instr(part, SAYS)
        return F.struct(unescape(F.substring(part, F.lit(len(TURN) + 1), says - len(TURN) - 1)).alias("role"),
                        unescape(F.substring(part, says + len(SAYS), F.length(part))).alias("text"))
    # Every turn ends with END, so the last part is empty.
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)
