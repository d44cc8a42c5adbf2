"""Normalize chat records from various JSON layouts into canonical turns, using only DataFrame functions.

A record's fingerprint is the hash of its sorted field paths, such as ``messages[].role``. A layout is selected once
per fingerprint. Layouts are declarative: they only specify which paths hold the roles and the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from halfspace.frames import aggregate, with_column_exprs, project, quoted
from halfspace.operators.skew import broadcast_or_prepare_skew_join
from halfspace.sources.scratch import materialize


def _text_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class TurnSpec:
    """Extracts a single turn with a fixed ``role`` and the text at ``path``.

    Any text at ``addition`` is appended after a blank line. An ``optional`` turn is dropped if its text is empty.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        parts = [
            nullif(_text_at(record, path), lit(""))
            for path in (self.path, self.addition)
            if path
        ]
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageListSpec:
    """Extracts one turn per object in the array at ``path``, or one from the record itself if ``path`` is None."""

    path: str | None
    role_field: str
    text_field: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [
            f"{self.path}[].{name}" if self.path else name
            for name in (self.role_field, self.text_field)
        ]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _text_at(message, self.role_field)
            alias_cases = (
                when(role == alias, name) for alias, name in self.aliases.items()
            )
            return _make_turn(
                coalesce(*alias_cases, role), _text_at(message, self.text_field)
            )

        messages = (
            try_variant_get(record, f"$.{self.path}", "array<variant>")
            if self.path
            else array(record)
        )
        return transform(messages, to_turn)


Layouts = Mapping[str, Sequence[TurnSpec | MessageListSpec]]

# Common layouts in public chat and instruction datasets. A record uses the first one whose required paths all exist.
LAYOUTS: Layouts = {
    "messages": [
        TurnSpec("system", "system", optional=True),
        MessageListSpec("messages", "role", "content"),
    ],
    "speakers": [
        MessageListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        )
    ],
    "authored": [MessageListSpec("messages", "author.role", "content.text")],
    "instruction": [
        TurnSpec("system", "system", optional=True),
        TurnSpec("user", "instruction", addition="input"),
        TurnSpec("assistant", "output"),
    ],
    "completion": [TurnSpec("user", "prompt"), TurnSpec("assistant", "completion")],
    "question": [
        TurnSpec("user", "question", addition="context"),
        TurnSpec("assistant", "answer"),
    ],
    "single_turn": [MessageListSpec(None, "role", "text")],
}


class ConversionResult(NamedTuple):
    """Output tables of :func:`normalize_turns`.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``; ``position`` is the sort key within a conversation.
    ``schemas`` has one row per ``fingerprint`` with its ``paths``, its ``records`` count and its ``layout``.
    ``unmapped`` has the ``conv_id`` and ``record`` of each record with a null id or no matching layout.
    """

    turns: DataFrame
    schemas: DataFrame
    unmapped: DataFrame


def _field_paths(depth: int) -> str:
    """Build SQL for the sorted field paths of the variant ``record``, up to ``depth`` levels, including null fields."""
    fields = "coalesce(map_entries(try_cast(item AS MAP<STRING, VARIANT>)), array())"
    items = "try_cast(node.value AS ARRAY<VARIANT>)"
    child = f"named_struct('path', concat(node.path, if({items} IS NULL, '.', '[].'), f.key), 'value', f.value)"
    children = f"flatten(transform(coalesce({items}, array(node.value)), item -> transform({fields}, f -> {child})))"
    level = "array(named_struct('path', '', 'value', record))"
    paths = []
    for _ in range(depth):
        level = f"flatten(transform({level}, node -> {children}))"
        paths.append(f"transform({level}, node -> substr(node.path, 2))")
    return f"sort_array(array_distinct(concat({', '.join(paths)})))"


def normalize_turns(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    *,
    id_column: str = "conv_id",
    record_column: str = "record",
    order_column: str | None = None,
) -> ConversionResult:
    """Convert JSON records, each a full or partial conversation, into one row per turn.

    Records in a conversation are ordered by ``order_column``, nulls last, with ties broken by role and text. Duplicate
    records produce duplicate turns, and null roles and texts become empty strings. Records with a null id, null or
    invalid JSON, or no matching layout go to ``unmapped``. Other columns are ignored; empty input gives empty tables.
    """
    required_paths = {
        name: [path for spec in specs for path in spec.required_paths()]
        for name, specs in layouts.items()
    }
    max_depth = max(
        path.count(".") + 1 for paths in required_paths.values() for path in paths
    )
    order_expr = quoted(order_column) if order_column else "0"
    df = project(
        records, conv_id=quoted(id_column), place=order_expr, json=quoted(record_column)
    )
    # Wrap the parse in a generator so the optimizer does not inline it into every reference to the result.
    df = with_column_exprs(
        with_column_exprs(df, record="explode(array(try_parse_json(json)))"),
        paths=_field_paths(max_depth),
    )
    df = with_column_exprs(df, fingerprint="xxhash64(paths)")

    layout_cases = [
        when(size(array_except(lit(paths), "paths")) == 0, name)
        for name, paths in required_paths.items()
    ]
    schemas = aggregate(df, ["fingerprint", "paths"], records="count(*)")
    schemas = materialize(schemas.withColumn("layout", coalesce(*layout_cases)))
    df = df.join(
        broadcast_or_prepare_skew_join(
            schemas.select("fingerprint", "layout"), schemas.count(), "fingerprint"
        ),
        "fingerprint",
    )

    turn_cases = [
        when(
            col("layout") == name,
            concat(*(spec.turns(col("record")) for spec in specs)),
        )
        for name, specs in layouts.items()
    ]
    record_turns = df.filter("conv_id IS NOT NULL").select(
        "conv_id", "place", coalesce(*turn_cases).alias("turns")
    )
    # Break ties on the first turn and a hash of all turns, to avoid copying a long record into every turn's position.
    tiebreaker = "struct(get(turns, 0).role AS role, if(size(turns) = 1, turns[0].text, hex(xxhash64(turns))) AS text)"
    turns = project(
        with_column_exprs(record_turns, tie=tiebreaker),
        "conv_id",
        "place",
        "tie",
        "posexplode_outer(turns) AS (step, turn)",
    )
    turns = turns.filter("step IS NOT NULL")
    position_expr = "struct(place IS NULL AS is_last, place, tie, step) AS position"
    unmapped = project(
        df.filter("conv_id IS NULL OR layout IS NULL"), "conv_id", record="json"
    )
    return ConversionResult(
        project(turns, "conv_id", position_expr, "turn.role", "turn.text"),
        schemas,
        unmapped,
    )
