"""Format conversations as training text with a loss mask, and parse them back, using only native Spark expressions."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and escaping rules for serializing a conversation.

    Consecutive turns with the same role form a block: `opening`, the role, `body`, the texts joined by `separator`,
    and `closing`. Within roles and texts, each marker and `escape` itself is encoded as `escape` plus a digit. This
    prevents turn injection and lets turns round-trip exactly. The loss mask covers the texts of `loss_roles`.
    """

    opening: str = "<turn>"
    body: str = "<says>"
    separator: str = "<more>"
    closing: str = "</turn>"
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self._controls[1:]
        prefix = self.opening[:1]
        if (
            len(self.escape) != 1
            or {self.escape, prefix} & set(string.digits)
            or self.escape in "".join(markers)
        ):
            raise ValueError(
                "the escape must be one character that no marker holds, and none may start with a digit"
            )
        if not prefix or any(marker.rfind(prefix) != 0 for marker in markers):
            raise ValueError(
                "all markers must start with the same character, and hold it only there"
            )
        if any(marker.startswith(other) for marker, other in permutations(markers, 2)):
            raise ValueError("no marker may start with another")

    @property
    def _controls(self) -> list[str]:
        return [self.escape, self.opening, self.body, self.separator, self.closing]

    def escaped(self, text: Column) -> Column:
        for digit, control in enumerate(self._controls):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{digit}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for digit, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{self.escape}{digit}"), F.lit(control))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its `role` and `text`."""

        def parse_block(block: Column) -> Column:
            role, body = (F.substring_index(block, self.body, side) for side in (1, -1))
            texts = F.split(
                F.substring_index(body, self.closing, 1), re.escape(self.separator)
            )
            roles = F.array_repeat(self.unescaped(role), F.size(texts))
            return F.zip_with(
                roles,
                texts,
                lambda turn_role, text: _struct(
                    role=turn_role, text=self.unescaped(text)
                ),
            )

        blocks = F.filter(
            F.split(formatted, re.escape(self.opening)), lambda block: block != ""
        )
        return F.flatten(F.transform(blocks, parse_block))

    def read_loss_text(self, formatted: Column, spans: Column) -> Column:
        """Unescape and concatenate the text covered by the loss mask, without a separator."""
        span_texts = F.transform(
            spans,
            lambda span: F.substr(
                formatted, span["start"] + 1, span["stop"] - span["start"]
            ),
        )
        return F.array_join(F.transform(span_texts, self.unescaped), "")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Spans are zero-based code point offsets with an exclusive `stop`. Turn n goes to part n // `turns_per_part`, so a
    very long conversation is split across rows and tasks; reading the parts in order recovers all its turns.

    A null role or text is treated as empty. Turns with a null number come last, in a null part. Turns with duplicate
    numbers are all kept, ordered by role and text. Rows with a null `conv_id` are grouped into one conversation.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    part = F.expr(f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part}").alias(
        "part"
    )
    sorted_turns = F.sort_array(
        F.collect_list(_struct(turn=F.col("turn"), role=role, text=text))
    )
    escaped_turns = F.transform(
        sorted_turns,
        lambda turn: _struct(
            role=template.escaped(turn["role"]),
            text=template.escaped(turn["text"]),
            has_loss=turn["role"].isin(list(template.loss_roles)),
        ),
    )
    parts = turns.groupBy("conv_id", part).agg(escaped_turns.alias("turns"))
    rendered_turns = F.zip_with(
        "layout", "turns", lambda span, turn: F.concat(span["lead"], turn["text"])
    )
    loss_spans = F.filter("layout", lambda span: span["has_loss"])
    return parts.withColumn(
        "layout", _build_turn_layout(F.col("turns"), template)
    ).select(
        "conv_id",
        "part",
        F.concat(F.array_join(rendered_turns, ""), F.lit(template.closing)).alias(
            "text"
        ),
        F.transform(
            loss_spans, lambda span: _struct(start=span["start"], stop=span["stop"])
        ).alias("loss_spans"),
    )


def _build_turn_layout(turns: Column, template: ChatTemplate) -> Column:
    """Compute each turn's marker prefix and text span. Consecutive turns with the same role share a block."""

    def append_span(spans: Column, turn: Column) -> Column:
        previous = F.try_element_at(spans, F.lit(-1))
        header = F.concat(F.lit(template.opening), turn["role"], F.lit(template.body))
        prefix = (
            F.when(previous.isNull(), header)
            .when(previous["role"] == turn["role"], template.separator)
            .otherwise(F.concat(F.lit(template.closing), header))
        )
        start = F.coalesce(previous["stop"], F.lit(0)) + F.length(prefix)
        stop = start + F.length(turn["text"])
        span = _struct(
            role=turn["role"],
            has_loss=turn["has_loss"],
            lead=prefix,
            start=start,
            stop=stop,
        )
        return F.concat(spans, F.array(span))

    empty_layout = F.array().cast(
        "array<struct<role string, has_loss boolean, lead string, start int, stop int>>"
    )
    return F.aggregate(turns, empty_layout, append_span)


def _struct(**fields: Column) -> Column:
    return F.named_struct(
        *(item for name, value in fields.items() for item in (F.lit(name), value))
    )
