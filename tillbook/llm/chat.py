"""Format conversations for training using only Spark's built-in functions.

A :class:`ChatTemplate` defines the turn delimiters, the roles included in the loss, and a finite-state machine
over roles. Each conversation is processed in turn order, validating every transition and emitting three segments
per turn: header, body and footer. Control strings in the text are escaped to prevent turn injection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arguments import ColumnOrName, as_column
from tillbook.llm.columns import text_or_empty
from tillbook.operators.windows import SlicedWindow

START_STATE = None


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``opener + role + separator + text + closer``.

    The state is the previous turn's role, or :data:`START_STATE`, and ``transitions`` lists the roles allowed
    after each state. The delimiters and ``reserved`` are the control strings. Within a role or text, the
    ``n``-th control string is encoded as ``escape``, ``n`` and a semicolon; ``escape`` itself uses code 0.
    """

    opener: str = "<|"
    separator: str = "|>\n"
    closer: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closer: bool = False
    transitions: tuple[tuple[str | None, tuple[str, ...]], ...] = (
        (START_STATE, ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user", "tool")),
        ("tool", ("assistant", "tool")),
    )

    def __post_init__(self):
        code_characters = set("0123456789;")
        if len(self.escape) != 1 or self.escape in code_characters:
            raise ValueError(
                "the escape must be one character other than a digit or a semicolon"
            )
        for control in (self.opener, self.separator, self.closer, *self.reserved):
            if not control or self.escape in control or control[0] in code_characters:
                raise ValueError(
                    f"the control string {control!r} could be mistaken for an escape"
                )
        for marker in (self.separator, self.closer):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"the marker {marker!r} overlaps itself, so a text could end in a part of it"
                )

    def escaped(self, text: ColumnOrName) -> Column:
        return reduce(_replace, self._codes().items(), as_column(text))

    def unescaped(self, text: ColumnOrName) -> Column:
        return reduce(
            _replace,
            [(code, literal) for literal, code in reversed(self._codes().items())],
            as_column(text),
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid."""
        conditions = (
            state.eqNullSafe(source) & role.isin(*roles)
            for source, roles in self.transitions
        )
        return reduce(lambda acc, condition: acc | condition, conditions, F.lit(False))

    def parse(self, formatted: ColumnOrName) -> Column:
        """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""
        turn_pattern = F.lit(
            "(?s)"
            + "(.*?)".join(map(re.escape, (self.opener, self.separator, self.closer)))
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            ),
        )

    def _codes(self) -> dict[str, str]:
        literals = dict.fromkeys(
            (self.escape, self.opener, self.separator, self.closer, *self.reserved)
        )
        return {text: f"{self.escape}{index};" for index, text in enumerate(literals)}


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build header, body and footer segments for each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``position`` (zero-based within the conversation), ``text``, ``loss`` and ``in_order``
    (whether the turn's role transition is valid). An invalid turn is still formatted, and its role becomes
    the next state. Long conversations are distributed across multiple tasks.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turns
    sort first, with ties on ``turn`` broken by role and then by a hash of the text. Duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces no segments.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    window = SlicedWindow.over(
        rows.withColumn("digest", F.md5("text")),
        ["conv_id"],
        ["turn", "role", "digest"],
    )
    turns_with_state = (
        window.with_row_number("number").with_previous(state="role").rows()
    )

    is_loss_role = F.col("role").isin(*template.loss_roles)
    turn_parts = (
        (
            F.concat(
                F.lit(template.opener),
                template.escaped("role"),
                F.lit(template.separator),
            ),
            F.lit(False),
        ),
        (template.escaped("text"), is_loss_role),
        (F.lit(template.closer), is_loss_role & F.lit(template.loss_on_closer)),
    )
    start_position = (F.col("number") - 1) * len(turn_parts)
    segments = (
        F.struct(
            (start_position + offset).alias("position"),
            text.alias("text"),
            loss.alias("loss"),
        )
        for offset, (text, loss) in enumerate(turn_parts)
    )
    in_order = template.allows(F.col("state"), F.col("role")).alias("in_order")
    return turns_with_state.select(
        "conv_id", in_order, F.array(*segments).alias("segments")
    ).select("conv_id", F.inline("segments"), "in_order")


def assemble_conversations(segments: DataFrame) -> DataFrame:
    """Return one row per conversation with its formatted ``text``, ``segments`` (text and loss) and ``is_valid``.

    Each conversation must fit in a single row. Read larger ones from :func:`build_chat_segments` by position.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("position", "text", "loss")))
    conversations = segments.groupBy("conv_id").agg(
        F.transform(
            sorted_segments, lambda segment: segment.dropFields("position")
        ).alias("segments"),
        F.bool_and("in_order").alias("is_valid"),
    )
    return conversations.select(
        "conv_id",
        F.array_join("segments.text", "").alias("text"),
        "segments",
        "is_valid",
    )


def extract_loss_text(
    segments: ColumnOrName, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the segments selected by the loss mask, without a separator, and unescape the result."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(F.array_join(loss_segments["text"], ""))


def _replace(text: Column, change: tuple[str, str]) -> Column:
    return F.replace(text, *map(F.lit, change))
