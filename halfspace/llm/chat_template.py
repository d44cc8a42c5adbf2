"""Render canonical turns as training text with a loss mask and parse them back, using only DataFrame functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    collect_list,
    concat,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

_ESCAPE = "\\"

# Page size, in code points, used when slicing formatted text.
_PAGE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, ``separator``, text and ``end``.

    In roles and texts, these three markers and the ``reserved`` strings are escaped with a backslash after their first
    character, and backslashes are doubled. This prevents text from injecting a turn and is fully reversible.
    """

    start: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.start, self.separator, self.end)
        if any(
            len(token) < 2 or _ESCAPE in token for token in (*markers, *self.reserved)
        ):
            raise ValueError(
                "control strings need two characters at least and may not hold a backslash"
            )
        suffixes = {marker[i:] for marker in markers for i in range(1, len(marker))}
        if any(
            marker.startswith(suffix) or suffix.startswith(marker)
            for marker in markers
            for suffix in suffixes
        ):
            raise ValueError(
                "markers may not overlap, or a text next to one could complete another"
            )

    def escape(self, text: Column) -> Column:
        text = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        for token in (self.start, self.separator, self.end, *self.reserved):
            text = replace(text, lit(token), lit(token[0] + _ESCAPE + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render_turns(self, turns: DataFrame) -> DataFrame:
        """Return ``conv_id``, ``position``, ``has_loss`` and the escaped ``header`` and ``body`` for each turn.

        Turns are not aggregated, so this also works for conversations too long to fit in a single value.
        """
        role, text = (coalesce(name, lit("")) for name in ("role", "text"))
        header = concat(lit(self.start), self.escape(role), lit(self.separator)).alias(
            "header"
        )
        has_loss = role.isin(*self.loss_roles).alias("has_loss")
        return turns.select(
            "conv_id", "position", has_loss, header, self.escape(text).alias("body")
        )

    def format(self, turns: DataFrame) -> DataFrame:
        """Return one row per ``conv_id`` with its ``formatted`` text and ``loss_spans`` covering ``loss_roles`` texts.

        Each span has a zero-based ``start`` and a ``length`` in code points. Turns are ordered by ``position``, then
        role and text, and duplicates are kept. Null roles and texts become empty strings. Other columns are ignored;
        empty input gives an empty result.
        """
        rendered = self.render_turns(turns).withColumn(
            "whole", concat("header", "body", lit(self.end))
        )
        turn_window = Window.partitionBy("conv_id").orderBy(
            "position", "header", "body"
        )
        end_offset = F.sum(F.length("whole")).over(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        length = F.length("body").cast("long")
        span = struct(
            (end_offset - len(self.end) - length).alias("start"), length.alias("length")
        )
        turn_spans = rendered.select(
            "conv_id", struct(span.alias("span"), "has_loss", "whole").alias("turn")
        )
        conversations = turn_spans.groupBy("conv_id").agg(
            sort_array(collect_list("turn")).alias("turns")
        )
        return conversations.select(
            "conv_id",
            array_join("turns.whole", "").alias("formatted"),
            F.filter("turns", lambda turn: turn["has_loss"])["span"].alias(
                "loss_spans"
            ),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(rendered: Column) -> Column:
            parts = split(
                substr(rendered, lit(len(self.start) + 1)), re.escape(self.separator), 2
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator.

        Spark locates a code point by scanning from the start of the string. Splitting the text into pages once and
        reading only the pages that each span covers keeps the runtime linear in the conversation length.
        """

        def extract_span(pages: Column, span: Column) -> Column:
            first_page = floor(span["start"] / _PAGE).cast("int")
            offset = span["start"] % _PAGE
            span_pages = F.slice(
                pages,
                first_page + 1,
                ceil((offset + span["length"]) / _PAGE).cast("int"),
            )
            return substr(array_join(span_pages, ""), offset + 1, span["length"])

        # Bind the pages to a lambda argument so they are computed once rather than once per span.
        wrapped_pages = array(
            regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE}}}"), 0)
        )
        span_texts = transform(
            wrapped_pages,
            lambda pages: transform(loss_spans, lambda span: extract_span(pages, span)),
        )[0]
        return self.unescape(array_join(span_texts, ""))
