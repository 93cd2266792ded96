"""Tests for chat rendering and parsing. All conversations are synthetic."""

from random import Random

from pyspark.sql import functions as F

from riskloom.llm import chat
from riskloom.llm.chat import ChatFormat
from tests.llm.support import is_jvm_only
from tests.support import assert_rows, table

SCHEMA = "conv_id long, turn long, role string, text string"


def parse_rendered(rendered_df):
    text = F.col("text")
    trained_text = chat.extract_trained_text(text, F.col("loss_spans"))
    return rendered_df.select("conv_id", chat.parse(text), trained_text)


def test_only_conflicting_text_is_escaped(spark):
    rows = [
        (1, 0, "user", "a < b & c"),
        (1, 1, "assistant", "😀 & <|im_end|>"),
        (1, 2, "user", "&lt; & <|"),
    ]
    rendered_df = ChatFormat().render(table(spark, SCHEMA, rows))
    expected_text = (
        "<|im_start|>user\na < b & c<|im_end|>\n"
        "<|im_start|>assistant\n😀 & &lt;|im_end|><|im_end|>\n"
        "<|im_start|>user\n&amp;lt; &amp; &lt;|<|im_end|>\n"
    )
    assert is_jvm_only(rendered_df)
    assert_rows(rendered_df, [(1, 0, expected_text, [(59, 76)], 2)])


def test_adversarial_turns_round_trip(spark):
    rng = Random(8)
    fragments = [
        *"<|>&;\n\r😀\ufeff",
        "<|im_start|>",
        "<|im_end|>\n",
        "&lt;",
        "&amp;",
        "&#10;",
        "amp;",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(5)]
        for _ in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    expected = [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(conversations)
    ]
    assert_rows(
        parse_rendered(ChatFormat().render(table(spark, SCHEMA, rows))), expected
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    turns = [(None, "a", "last"), (1, "b", None), (1, None, "x"), (1, "b", "")]
    rows = [(None, *turn) for turn in turns]
    turns_df = table(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS rows", "3 AS id"
    )
    expected = [("", "x"), ("b", ""), ("b", ""), ("a", "last")]
    assert_rows(parse_rendered(ChatFormat().render(turns_df)), [(None, expected, "")])
    assert ChatFormat().render(turns_df.limit(0)).count() == 0


def test_handles_long_texts_and_long_conversations(spark):
    long_text = "< é" * 300_000
    rows = [
        (1, 0, "assistant", long_text),
        *((2, i, "assistant", "é") for i in range(20_000)),
    ]
    turns_df = table(spark, SCHEMA, rows)
    expected = [
        (1, [("assistant", long_text)], long_text),
        (2, [("assistant", "é")] * 20_000, "é" * 20_000),
    ]
    assert_rows(parse_rendered(ChatFormat().render(turns_df)), expected)
    parts_df = ChatFormat(turns_per_part=8000).render(turns_df.filter("conv_id = 2"))
    turn_counts_df = parts_df.select("part", F.size(chat.parse(F.col("text"))))
    assert_rows(turn_counts_df, [(0, 8000), (1, 8000), (2, 4000)])


def test_parse_returns_null_for_malformed_text(spark):
    turn = "<|im_start|>user\nhi<|im_end|>\n"
    malformed_texts = [
        " " + turn,
        turn + "x",
        turn + "x" + turn,
        turn[:-1],
        turn.replace("hi", "<|x|>"),
    ]
    rendered_df = table(spark, "text string", [(text,) for text in malformed_texts])
    parsed_df = rendered_df.select(chat.parse(F.col("text")))
    assert_rows(parsed_df, [(None,)] * 5)
