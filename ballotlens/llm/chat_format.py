"""Build training transcripts from chat event logs using only DataFrame operations.

A log has one ``(conv_id, turn, seq, kind, role, text)`` row per event, in any order. ``turn`` identifies and orders
the messages in a conversation, and ``seq`` orders the events of a message:

- ``message``, ``edit`` and ``regenerate`` overwrite the message with their text, which may be empty;
- ``delta`` appends a streamed chunk of text;
- ``delete`` removes the message until a later event overwrites it.

If messages are identified and ordered by a composite key, pass its columns as ``turn_cols``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    lit,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from ballotlens.llm.frames import let, text_or_empty

MESSAGE, EDIT, REGENERATE, DELTA, DELETE = KINDS = (
    "message",
    "edit",
    "regenerate",
    "delta",
    "delete",
)
TURN = ("turn",)
TURN_WITH_TIEBREAKER = ("turn", "tie")


@dataclass(frozen=True, kw_only=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    control string. The control strings are the three markers plus the ``reserved`` markers of other templates.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "Control strings need at least two characters and no backslash."
            )
        if any(
            control[0] in marker[1:]
            for control in self.controls
            for marker in self.controls[:3]
        ):
            raise ValueError(
                "No control string may begin with a character that occurs inside a marker."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings: the three markers followed by the reserved strings."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text with no control string left in it."""
        pattern = "|".join(map(re.escape, self.controls))
        return regexp_replace(
            replace(text, lit("\\"), lit("\\\\")), f"(?s)(?={pattern})(.)", r"$1\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, transcript: Column) -> Column:
        """Parse a rendered transcript into an array with one ``(role, text)`` struct per turn."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                turn, f"{re.escape(self.role_end)}|{re.escape(self.turn_end)}"
            )
            return let(
                parts,
                lambda fields: struct(*map(self.unescape, (fields[0], fields[1]))),
            )

        turns = F.filter(
            split(transcript, re.escape(self.turn_start)), lambda _, idx: idx > 0
        )
        return transform(turns, parse_turn).cast(
            "array<struct<role: string, text: string>>"
        )


DEFAULT_TEMPLATE = ChatTemplate()


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert finished turns ``(conv_id, turn, role, text)`` to an event log with one ``message`` event per row.

    Each row remains a separate message, keyed by ``TURN_WITH_TIEBREAKER``. Rows with the same turn are ordered by
    role, then text. The output is already partitioned as ``fold_events`` requires.
    """
    df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    tiebreaker = row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    )
    return df.withColumns({"tie": tiebreaker, "seq": lit(0), "kind": lit(MESSAGE)})


def fold_events(events_df: DataFrame, turn_cols: Sequence[str] = TURN) -> DataFrame:
    """Replay the event log and return the final ``(conv_id, turn, role, text)`` of each non-deleted message.

    The log is partitioned by conversation and message to distribute long conversations across tasks.
    Events are deduplicated, and those with a null or unknown kind are dropped. A null ``seq`` sorts first. For equal
    ``seq``, deltas sort last and remaining ties are broken by kind, then text. Null text is treated as empty. Each
    message takes its latest non-null role, defaulting to an empty string. Other columns are ignored.
    """
    event = struct(
        "seq",
        (col("kind") == DELTA).alias("appends"),
        "kind",
        text_or_empty("text").alias("text"),
    )
    last_role = F.max(when(col("role").isNotNull(), struct("seq", "role")))["role"]
    grouped_events = events_df.where(col("kind").isin(*KINDS)).groupBy(
        "conv_id", *turn_cols
    )
    history_df = grouped_events.agg(
        last_role.alias("role"), sort_array(collect_set(event)).alias("steps")
    )

    # Only the last overwrite and the deltas after it matter. Concatenating them once keeps the cost linear.
    last_reset_idx = array_max(
        transform("steps", lambda step, idx: when(step["appends"], 0).otherwise(idx))
    )
    compacted_df = history_df.withColumn(
        "steps", F.slice("steps", last_reset_idx + 1, size("steps"))
    )
    return compacted_df.where(col("steps")[0]["kind"] != DELETE).select(
        "conv_id",
        *turn_cols,
        text_or_empty("role").alias("role"),
        array_join("steps.text", "").alias("text"),
    )


def render_turns(
    messages_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
) -> DataFrame:
    """Render each message, replacing its ``role`` and ``text`` columns with ``written`` and ``span``.

    For ``loss_role`` messages, ``span`` is the zero-based ``(start, length)`` of the escaped text in ``written``,
    in UTF-8 bytes. There is no limit on conversation size.
    """
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    escaped_df = messages_df.withColumns(
        {"opening": header, "body": template.escape(col("text"))}
    )
    span = struct(octet_length("opening"), octet_length("body")).cast(
        "struct<start: long, length: long>"
    )
    rendered_cols = {
        "written": concat("opening", "body", lit(template.turn_end)),
        "span": when(col("role") == loss_role, span),
    }
    return escaped_df.withColumns(rendered_cols).drop("role", "text", "opening", "body")


def join_turns(
    turns_df: DataFrame, turn_cols: Sequence[str] = TURN, part_turns: int | None = None
) -> DataFrame:
    """Concatenate the output of ``render_turns`` into ``(conv_id, transcript, loss_mask)`` rows.

    ``loss_mask`` lists the spans within the transcript. A transcript is a single value, so it must stay below Spark's
    2 GB limit. Set ``part_turns`` to distribute a conversation of any length across tasks: each range of that many
    turn numbers becomes a row with its own ``part`` number and mask. Concatenating the parts in ascending order,
    nulls last, gives the full transcript.
    """
    keys = ["conv_id"]
    if part_turns is not None:
        if part_turns < 1:
            raise ValueError("A part must span at least one turn.")
        turns_df = turns_df.withColumn("part", floor(col(turn_cols[0]) / part_turns))
        keys = [*keys, "part"]
    byte_length = octet_length("written")
    turn_window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, turn_cols))
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = turns_df.withColumn(
        "offset", F.sum(byte_length).over(cumulative_window) - byte_length
    )
    span = col("span").withField("start", col("offset") + col("span.start"))
    return offsets_df.groupBy(*keys).agg(
        array_join(
            sort_array(collect_list(struct("offset", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(collect_list(span)).alias("loss_mask"),
    )


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turn_cols: Sequence[str] = TURN,
    part_turns: int | None = None,
) -> DataFrame:
    """Replay an event log and render each conversation that has at least one remaining message.

    See ``join_turns`` for the output format. Rows with a null ``conv_id`` form one conversation, null turns sort
    last, and empty input produces empty output.
    """
    return join_turns(
        render_turns(fold_events(events_df, turn_cols), template), turn_cols, part_turns
    )


def format_finished_turns(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int | None = None,
) -> DataFrame:
    """Build transcripts from finished turns by applying ``turns_to_events`` and then ``format_chats``."""
    return format_chats(
        turns_to_events(turns_df), template, TURN_WITH_TIEBREAKER, part_turns
    )


def extract_masked_texts(transcript: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask, in order."""

    def extract_spans(data: Column) -> Column:
        spans = transform(
            loss_mask, lambda span: substring(data, span["start"] + 1, span["length"])
        )
        return transform(
            spans, lambda escaped: ChatTemplate.unescape(escaped.cast("string"))
        )

    return let(transcript.cast("binary"), extract_spans)
