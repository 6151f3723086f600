"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

import random

from pyspark.sql.functions import asc_nulls_last, col, lit

from pubimpact.llm import chat_format as chat

TURNS_SCHEMA = "conv_id long, turn long, role string"


def make_content_part(
    kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None
):
    return kind, text, uri, width, height, seconds, pages


def parse_formatted_chats(formatted_df):
    text = col("formatted")
    sorted_df = formatted_df.orderBy("conv_id", asc_nulls_last("segment"))
    return sorted_df.select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_span_text(text, col("loss_spans")),
    )


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        make_content_part("text", "\U0001f600 What is <|image|>?"),
        make_content_part("image", uri="store/heron.png", width=57, height=28),
        make_content_part("audio", uri="store/call.wav", seconds=1.5),
    ]
    answer = [
        make_content_part(None, "See [IN"),
        make_content_part("text", "ST]"),
        make_content_part("document", uri="a.pdf", pages=3),
    ]
    invalid_parts = [
        None,
        make_content_part("image", width=-60, height=-60),
        make_content_part("audio", seconds=float("inf")),
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 3, None, None)]
    rows.append((1, 2, "tool", [*invalid_parts, make_content_part("video", uri="v")]))
    result = chat.format_chats(
        spark.createDataFrame(rows, f"{TURNS_SCHEMA}, parts {chat.PARTS_SCHEMA}")
    ).head()

    assert result.formatted == (
        "[INST]\U0001f600 What is <\\|image|>?\n<|image|>\n<|audio|>[/INST]"
        "[REPLY]See [IN\nST]\n<|document|></s>"
        "[ROLE]tool[/ROLE]\n<|image|>\n<|audio|>\n<|file|>[/TURN][ROLE][/ROLE][/TURN]"
    )
    assert [attachment[:3] for attachment in result.attachments] == [
        ("image", "store/heron.png", 3),
        ("audio", "store/call.wav", 38),
        ("document", "a.pdf", 768),
        ("image", None, 1),
        ("audio", None, 1),
        ("file", "v", 1),
    ]
    assert (result.n_turns, result.attachment_tokens) == (4, 812)

    def get_span_text(span):
        return result.formatted[span.start : span.start + span.length]

    assert all(
        get_span_text(attachment) == f"<|{attachment.kind}|>"
        for attachment in result.attachments
    )
    assert list(map(get_span_text, result.loss_spans)) == ["See [IN", "ST]"]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"\\\\[<>]/s$ \n\r é\U0001f600",
        "[\\INST]",
        "INST]",
        "$1",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "system", None]
    rows = [
        (
            conv_id,
            turn,
            rng.choice([*roles, make_adversarial_text()]),
            rng.choice([None, *[make_adversarial_text()] * 9]),
        )
        for conv_id in range(150)
        for turn in range(rng.randrange(1, 6))
    ]
    rows.append((150, 0, "assistant", "long </s>" * 50_000))
    turns = spark.createDataFrame(
        rng.sample(rows, len(rows)), f"{TURNS_SCHEMA}, text string"
    )
    turns = turns.withColumns(
        {name: lit(1) for name in ("parts", "segment", "formatted")}
    )
    actual = parse_formatted_chats(
        chat.format_chats(chat.wrap_text_as_parts(turns))
    ).collect()
    assert len(actual) == 151
    for conv_id, parsed_turns, loss_text in actual:
        expected_turns = [
            (role or "", text or "") for conv, _, role, text in rows if conv == conv_id
        ]
        assert list(map(tuple, parsed_turns)) == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_segments_long_conversation_and_orders_negative_duplicate_and_null_turns(spark):
    rows = [
        (None, -1, "user", "first"),
        (None, 0, "assistant", "b"),
        (None, 0, "user", "a"),
    ]
    rows += [(None, turn // 2, "user", f"t{turn // 2}") for turn in range(2, 20)]
    rows.append((None, None, "assistant", "last"))
    turns = chat.wrap_text_as_parts(
        spark.createDataFrame(rows[::-1], f"{TURNS_SCHEMA}, text string")
    )
    segments = parse_formatted_chats(
        chat.format_chats(turns, turns_per_segment=4)
    ).collect()
    assert len(segments) == 5
    assert [tuple(turn) for row in segments for turn in row[1]] == [
        row[2:] for row in rows
    ]


def test_handles_empty_input_and_uses_one_shuffle_without_python_udfs(
    spark, corpus_dir
):
    turns = chat.wrap_text_as_parts(
        spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    )
    assert chat.format_chats(turns.limit(0)).count() == 0
    plan = chat.format_chats(turns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
