"""Tests for chat event folding and transcript rendering. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col

from ballotlens.llm import queries
from ballotlens.llm.chat_format import (
    DEFAULT_TEMPLATE,
    KINDS,
    ChatTemplate,
    fold_events,
    format_chats,
    format_finished_turns,
    extract_masked_texts,
)
from ballotlens.sources.tables import inline_table
from tests.comparing import physical_plan
from tests.llm.corpus import with_clashing_columns


def make_event_log(spark, events):
    schema = "conv_id long, turn long, seq long, kind string, role string, text string"
    return with_clashing_columns(inline_table(spark, events, schema))


def make_turns(spark, rows):
    return with_clashing_columns(
        inline_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def parse_formatted_chats(formatted, template=DEFAULT_TEMPLATE):
    transcript = col("transcript")
    parsed = formatted.select(
        "conv_id",
        template.parse(transcript),
        extract_masked_texts(transcript, col("loss_mask")),
    )
    return {
        conv_id: (list(map(tuple, messages)), masked_texts)
        for conv_id, messages, masked_texts in parsed.collect()
    }


def test_renders_event_log_as_transcript_with_loss_mask(spark):
    events = [
        (1, 0, 0, "message", "user", "helo"),
        (1, 1, 1, "delta", "assistant", "Pardon"),
        (1, 0, 2, "edit", None, "olá </s>"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 5, "delta", None, " there"),
        (1, 1, 4, "delta", None, "Hi"),
        (1, 1, 4, "delta", None, "Hi"),
        (1, 2, 6, "message", "user", "never mind"),
        (1, 2, 7, "delete", None, None),
    ]
    (row,) = format_chats(make_event_log(spark, events)).collect()
    user_turn = "<|im_start|>user<|im_sep|>olá <\\/s><|im_end|>"
    assistant_prefix = "<|im_start|>assistant<|im_sep|>"
    assert row.transcript == f"{user_turn}{assistant_prefix}Hi there<|im_end|>"
    assert list(map(tuple, row.loss_mask)) == [
        (len((user_turn + assistant_prefix).encode()), 8)
    ]


def test_fold_events_matches_sequential_replay(spark):
    rng, events, state = random.Random(1), [], {}
    for seq in range(1500):
        message_key = rng.randrange(40), rng.randrange(5)
        (kind,), text = rng.choices(KINDS, [1, 1, 1, 6, 1]), rng.choice(
            [None, "", "a", f"é{seq}"]
        )
        role = rng.choice([None, None, "user", "assistant"])
        events.append((*message_key, seq, kind, role, text))
        last_role, current_text = state.get(message_key, ("", ""))
        if kind == "delta":
            current_text = None if current_text is None else current_text + (text or "")
        else:
            current_text = None if kind == "delete" else text or ""
        state[message_key] = role or last_role, current_text
    events += [
        *events[:200],
        (0, 0, 9999, None, "user", "x"),
        (0, 0, 9999, "typing", "user", "x"),
    ]
    rng.shuffle(events)

    folded = {
        (row.conv_id, row.turn): (row.role, row.text)
        for row in fold_events(make_event_log(spark, events)).collect()
    }
    assert folded == {
        message_key: message
        for message_key, message in state.items()
        if message[1] is not None
    }


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate(turn_start="<s>", role_end="$:", turn_end="</s>")],
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|",
        "[",
        "/s>",
        "$1",
        "\n",
        "\r",
        "🙂",
        "<|im_",
        "end|>",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(300)
    ]
    formatted = format_finished_turns(make_turns(spark, rows), template)
    for conv_id, (messages, masked_texts) in parse_formatted_chats(
        formatted, template
    ).items():
        assert messages == [row[2:] for row in rows if row[0] == conv_id]
        assert masked_texts == [text for role, text in messages if role == "assistant"]


def test_handles_edge_case_turns_and_long_conversation(spark):
    edge_cases = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    long_conversation = [
        (7, turn, "assistant", f"é{turn} " * 50) for turn in range(20_000)
    ]
    result = parse_formatted_chats(
        format_finished_turns(
            make_turns(spark, [*edge_cases, (None, 0, None, None), *long_conversation])
        )
    )
    assert result[None] == (
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        [],
    )
    assert result[7][1] == [text for *_, text in long_conversation]


def test_splitting_conversation_preserves_transcript_and_loss_mask(spark):
    turn_numbers = [None, None, 7, *range(-3, 95)]
    turns = make_turns(
        spark,
        [
            (1, turn, ("user", "assistant")[i % 2], f"é{i}</s>")
            for i, turn in enumerate(turn_numbers)
        ],
    )
    masked_texts = extract_masked_texts(col("transcript"), col("loss_mask"))
    (unsplit,) = (
        format_finished_turns(turns).withColumn("learned", masked_texts).collect()
    )
    split_df = format_finished_turns(turns, part_turns=10).withColumn(
        "learned", masked_texts
    )
    parts = split_df.orderBy(asc_nulls_last("part")).collect()
    assert [row.part for row in parts] == [*range(-1, 10), None]
    assert "".join(row.transcript for row in parts) == unsplit.transcript
    assert [text for row in parts for text in row.learned] == unsplit.learned
    with pytest.raises(ValueError, match="at least one turn"):
        format_finished_turns(turns, part_turns=0)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_event_log(spark, [])).count() == 0


@pytest.mark.parametrize("marker", ["#", "a\\b", "<<x"])
def test_rejects_unescapable_markers(marker):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(turn_end=marker)


def test_plan_has_two_shuffles_and_no_python_udfs(spark, sample_dir):
    plan = physical_plan(queries.chat_transcripts(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
