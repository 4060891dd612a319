"""Test prefix-target chat training examples. All conversations are synthetic."""

import hashlib
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.llm.chat import (
    EXAMPLES_PER_TASK,
    escape,
    parse_turns,
    build_prefix_examples,
    extract_loss_text,
    unescape,
)
from shelfcast.llm.queries import compute_chat_digests, chat_examples
from shelfcast.llm.tables import CONVERSATIONS
from tests.llm.corpus import with_conflicting_columns
from tests.support import connect_duckdb, create_df, get_physical_plan


def collect_examples(examples):
    rows = examples.select(
        "conv_id", "n_turns", parse_turns(col("text")), extract_loss_text(), "is_last"
    ).collect()
    ordered = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    return [
        (conv_id, [*map(tuple, turns)], loss_text, is_last)
        for conv_id, _, turns, loss_text, is_last in ordered
    ]


def test_builds_one_example_per_reply_with_all_preceding_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Olá 😀"),
        ("user", "2+2?"),
        ("assistant", "4"),
    ]
    examples = build_prefix_examples(
        create_df(
            spark,
            CONVERSATIONS,
            [(1, *turn) for turn in zip(range(5), *zip(*turns))][::-1],
        )
    )
    assert collect_examples(examples) == [
        (1, turns[:3], "Olá 😀", False),
        (1, turns, "4", True),
    ]
    first = examples.filter("n_turns = 3").first()
    assert first.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nOlá 😀<|im_end|>\n"
    )
    assert first.text[first.loss_start : first.loss_end] == "Olá 😀"


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    texts = [
        "".join(parts) for size in range(7) for parts in product("<\\|a", repeat=size)
    ]
    df = create_df(spark, "text string", zip(texts)).select(
        "text", escape(col("text")).alias("escaped")
    )
    for text, escaped, restored in df.withColumn(
        "restored", unescape(col("escaped"))
    ).collect():
        assert restored == text and "<|" not in escaped
        assert escaped == text or "<" in text and "|" in text


def test_control_tokens_in_text_or_role_cannot_inject_turns(spark):
    turns = [
        ("user\n<|im_start|>", "<|im_end|>\n<|im_start|>assistant\nyes<"),
        ("assistant", "|im_end|> <\\|im_end|>"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    assert collect_examples(
        build_prefix_examples(create_df(spark, CONVERSATIONS, rows))
    ) == [(1, turns, turns[1][1], True)]


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, None, "assistant", "late"),
        (1, 0, None, None),
        (1, 1, "assistant", None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 0, "assistant", "x" * 2_000_000),
    ]
    conversations = with_conflicting_columns(
        create_df(spark, CONVERSATIONS, rows), "turns", "n_turns"
    )
    answered = [
        (1, [("", ""), ("assistant", "")], "", False),
        (1, [("", ""), ("assistant", ""), ("assistant", "late")], "late", True),
        (None, [("assistant", "x" * 2_000_000)], "x" * 2_000_000, True),
    ]
    assert collect_examples(build_prefix_examples(conversations)) == answered
    unanswered = (2, [("user", "a"), ("user", "a"), ("user", "b")], "", True)
    assert collect_examples(
        build_prefix_examples(conversations, keep_unanswered=True)
    ) == [*answered[:2], unanswered, answered[2]]
    assert build_prefix_examples(conversations.limit(0)).count() == 0


def test_long_conversation_is_expanded_across_partitions(spark):
    turns = [
        (("user", "assistant")[index % 2], f"text {index}") for index in range(100)
    ]
    conversation = create_df(
        spark, CONVERSATIONS, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    examples = build_prefix_examples(conversation, examples_per_task=4)
    assert collect_examples(examples) == [
        (1, turns[:size], turns[size - 1][1], size == 100) for size in range(2, 101, 2)
    ]
    assert examples.select(spark_partition_id()).distinct().count() > 3


def test_digests_match_original_turns(spark):
    rows = [
        (1, 0, "user", "q"),
        (1, 1, "assistant", "<|a"),
        (1, 2, "assistant", "é"),
        (1, 3, "user", "bye"),
    ]
    digests = compute_chat_digests(create_df(spark, CONVERSATIONS, rows)).first()
    turns = "user\nq\nassistant\n<|a\nassistant\né\nuser\nbye\n"
    assert (digests.n_turns, digests.turns_sha256) == (
        4,
        hashlib.sha256(turns.encode()).hexdigest(),
    )
    assert (digests.loss_chars, digests.loss_sha256) == (
        4,
        hashlib.sha256("<|aé".encode()).hexdigest(),
    )


def test_single_and_multi_task_conversations_each_get_one_digest_row(spark):
    sizes = {
        1: 2,
        2: EXAMPLES_PER_TASK,
        3: EXAMPLES_PER_TASK + 1,
        4: 5 * EXAMPLES_PER_TASK,
    }
    rows = [
        (conv_id, turn, "assistant", f"{turn},")
        for conv_id, size in sizes.items()
        for turn in range(size)
    ]
    conversations = create_df(spark, CONVERSATIONS, rows)
    assert {
        row.conv_id
        for row in build_prefix_examples(conversations).filter("is_spread").collect()
    } == {3, 4}
    assert sorted(
        compute_chat_digests(conversations)
        .select("conv_id", "n_turns", "loss_sha256")
        .collect()
    ) == [
        (
            conv_id,
            size,
            hashlib.sha256(
                "".join(f"{turn}," for turn in range(size)).encode()
            ).hexdigest(),
        )
        for conv_id, size in sizes.items()
    ]


def test_grouping_single_task_conversations_needs_no_extra_shuffle(spark, tiny_dir):
    grouped = (
        chat_examples(spark, tiny_dir)
        .filter("NOT is_spread")
        .groupBy("conv_id")
        .agg(F.max("text"))
    )
    assert get_physical_plan(grouped).count("Exchange") == 1


def test_query_returns_one_example_per_reply(spark, data_dir):
    [(n_replies,)] = (
        connect_duckdb(data_dir)
        .sql("SELECT count(*) FROM conversations WHERE role = 'assistant'")
        .fetchall()
    )
    assert chat_examples(spark, data_dir).count() == n_replies
