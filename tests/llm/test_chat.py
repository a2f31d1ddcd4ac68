import random

from pyspark.sql import functions as F

from funnelmart.llm import chat
from tests.llm.corpus import documents, generate_text, uses_python
from tests.support import get_physical_plan, collect_tuples

# All conversations and attachment URIs in this file are synthetic.
TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"


def text(content):
    return {"type": "text", "text": content}


def parse_conversations(formatted_df):
    parsed_cols = chat.parse_turns(F.col("text")), chat.extract_loss_texts(
        F.col("text"), F.col("loss_spans")
    )
    conversations = {}
    for conv_id, turns, loss_texts in collect_tuples(
        formatted_df.orderBy("segment").select("conv_id", *parsed_cols)
    ):
        conv_turns, conv_loss_texts = conversations.setdefault(conv_id, ([], []))
        conv_turns += [(turn["role"], turn["text"]) for turn in turns]
        conv_loss_texts += loss_texts
    return conversations


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        text("look"),
        {"type": "image", "uri": "img/1", "width": 56, "height": 57},
        {"type": "audio", "uri": "snd/1", "seconds": 2.0},
    ]
    assistant_parts = [
        {"type": "document", "uri": "doc/1", "pages": 3},
        text("<|image|>"),
        {"type": "video"},
        text("ok"),
    ]
    turns_df = documents(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        TURNS_SCHEMA,
    )
    formatted_df = chat.format_conversations(turns_df)
    row = formatted_df.first()
    assert row.text == (
        "<|turn|>user<|says|>look\n<|image|>\n<|audio|><|end|>\n"
        "<|turn|>assistant<|says|><|document|>\n<\\|image|>\n<|unknown|>\nok<|end|>\n"
    )
    assert [(item.kind, item.uri, item.n_tokens) for item in row.attachments] == [
        ("image", "img/1", 6),
        ("audio", "snd/1", 50),
        ("document", "doc/1", 768),
        ("unknown", None, 1),
    ]
    assert all(
        row.text[item.start :][: item.length] == f"<|{item.kind}|>"
        for item in row.attachments
    )
    assert [row.text[span.start :][: span.length] for span in row.loss_spans] == [
        "<\\|image|>",
        "ok",
    ]
    assert row.expanded_tokens == (3 + 1 + 1 + 6 + 50) + (3 + 3 + 768 + 3 + 1 + 1)
    assert not uses_python(get_physical_plan(formatted_df))


def test_special_tokens_in_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        chat.OPEN,
        chat.SAYS,
        chat.CLOSE,
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        *"<[\\|>\n😀$1",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2))
        for _ in range(300)
    ]
    messages = [
        ("assistant" if n % 2 else role, content)
        for n, (role, content) in enumerate(messages)
    ]
    turns_df = documents(
        spark,
        [(1, n, role, [text(content)]) for n, (role, content) in enumerate(messages)],
        TURNS_SCHEMA,
    )
    formatted_df = chat.format_conversations(turns_df, turns_per_segment=64)
    assert parse_conversations(formatted_df) == {
        1: (messages, [content for role, content in messages if role == "assistant"])
    }
    assert (
        formatted_df.count() == 5
        and formatted_df.filter(r"text rlike '</s>|\\[/?INST]|<<SYS>>'").isEmpty()
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, None, "user", [text("last")]),
        (1, 0, "user", [text("b")]),
        (1, 0, "user", [text("a")]),
        (1, 1, "assistant", [text(long_text)]),
        (1, 1, "assistant", [text(long_text)]),
        (1, -1, None, [text(None)]),
        (None, 0, "assistant", None),
        (None, 1, "assistant", [None]),
        (
            2,
            0,
            "user",
            [
                {"type": "image", "width": -5},
                {"type": "audio", "seconds": float("nan")},
            ],
        ),
    ]
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert parse_conversations(
        chat.format_conversations(documents(spark, rows, TURNS_SCHEMA))
    ) == {
        1: (expected_turns, [long_text, long_text]),
        None: ([("assistant", "")] * 2, [""]),
        2: ([("user", "<|image|>\n<|audio|>")], []),
    }


def test_segment_size_is_bounded_with_many_tied_duplicate_and_unnumbered_turns(spark):
    tied = [(1, 3, "user", f"said {n:03}") for n in range(100)]
    duplicates = [(1, 4, "assistant", "again")] * 100
    unnumbered = [(1, None, "user", f"late {n:03}") for n in range(100)]
    rows = [
        (1, 0, "system", "first"),
        *tied,
        *duplicates,
        (1, 20, "user", "between"),
        *unnumbered,
    ]
    rows += [(None, 0, "assistant", "whose?")] * 40 + [(2, 0, "user", "short")]
    turns_df = documents(
        spark, [(*row[:3], [text(row[3])]) for row in reversed(rows)], TURNS_SCHEMA
    )

    formatted_df = chat.format_conversations(turns_df, turns_per_segment=16)
    assert formatted_df.agg(F.max("n_turns")).first()[0] <= 16
    assert parse_conversations(formatted_df) == parse_conversations(
        chat.format_conversations(turns_df)
    )
    assert parse_conversations(formatted_df)[1] == (
        [row[2:] for row in rows if row[0] == 1],
        ["again"] * 100,
    )
    segments_df = formatted_df.groupBy("conv_id", "n_segments").agg(
        F.sort_array(F.collect_list("segment"))
    )
    assert all(
        list(segments) == list(range(n_segments))
        for _, n_segments, segments in collect_tuples(segments_df)
    )
    assert not uses_python(get_physical_plan(formatted_df))


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_conversations(documents(spark, [], TURNS_SCHEMA)).isEmpty()
