"""Chat formatting by prefix-target expansion: one training example per assistant turn.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Within the text, a backslash is inserted after
every ``<`` that is followed by zero or more backslashes and a pipe. This prevents control token injection, is
exactly reversed by ``unescape``, and leaves all other text unchanged. Roles are URL-encoded, which does not
affect standard role names.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from shelfcast.llm.tables import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape every ``<|``, the prefix shared by all control tokens."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def build_prefix_examples(
    conversations_df: DataFrame,
    keep_unanswered: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> DataFrame:
    """Expand rows of (conv_id, turn, role, text) into examples that each end with an assistant turn.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text`` of the first ``n_turns`` turns, and a loss
    mask: the zero-based code point range [``loss_start``, ``loss_end``), which covers exactly the last reply.
    ``is_last`` flags a conversation's longest example. Turns after the last reply are dropped, unless
    ``keep_unanswered`` is set, which adds an example with an empty mask for them.

    Output size is quadratic in conversation length, so conversations with more than ``examples_per_task``
    examples are split across tasks and flagged with ``is_spread``. The examples of any other conversation stay
    in one partition and can be grouped by ``conv_id`` without a shuffle. Each conversation is aggregated into a
    single row, which its last example requires anyway.

    A null role or text is treated as empty, and an empty reply yields an example with an empty mask. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input yields no examples.
    """
    turn = struct(
        isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
    )
    turns_df = conversations_df.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def mark_example_end(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == ASSISTANT
        is_final = index == size("turns") - 1
        fields = struct((index + 1).alias("n_turns"), is_reply.alias("is_reply"))
        return when(is_reply | (is_final & lit(keep_unanswered)), fields)

    formatted_df = turns_df.select(
        "conv_id",
        transform("turns", _format_turn).alias("formatted"),
        array_compact(transform("turns", mark_example_end)).alias("endings"),
    ).withColumn("most_turns", array_max("endings.n_turns"))

    is_long = size("endings") > examples_per_task
    chunks_df = (
        formatted_df.filter(is_long)
        .withColumn(
            "first", explode(sequence(lit(1), size("endings"), lit(examples_per_task)))
        )
        .withColumn("endings", F.slice("endings", col("first"), examples_per_task))
        .withColumn("formatted", F.slice("formatted", 1, array_max("endings.n_turns")))
        .repartition(
            int(turns_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "conv_id",
            "first",
        )
    )
    colocated_df = _expand_conversations(formatted_df.filter(~is_long)).withColumn(
        "is_spread", lit(False)
    )
    return colocated_df.unionByName(
        _expand_conversations(chunks_df).withColumn("is_spread", lit(True))
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of (role, text) structs with their original values."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substring(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(
        F.filter(split(text, re.escape(TURN_START)), lambda _, index: index > 0),
        parse_turn,
    )


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _format_turn(turn: Column) -> Column:
    return concat(
        lit(TURN_START),
        url_encode(turn["role"]),
        lit("\n"),
        escape(turn["text"]),
        lit(TURN_END),
    )


def _expand_conversations(conversations_df: DataFrame) -> DataFrame:
    template_len = len(f"{TURN_START}{ASSISTANT}\n{TURN_END}")
    reply_length = when(
        col("is_reply"), length(element_at("formatted", col("n_turns"))) - template_len
    )
    # Unlike ``inline``, ``explode`` lets Spark prune the union branch excluded by a filter on ``is_spread``.
    exploded_df = conversations_df.withColumn("ending", explode("endings"))
    examples_df = exploded_df.select(
        "conv_id", "formatted", "most_turns", "ending.*"
    ).select(
        "conv_id",
        "n_turns",
        array_join(F.slice("formatted", 1, col("n_turns")), "").alias("text"),
        zeroifnull(reply_length).alias("reply_length"),
        (col("n_turns") == col("most_turns")).alias("is_last"),
    )
    loss_end = length("text") - len(TURN_END)
    loss_start = loss_end - col("reply_length")
    return examples_df.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_last",
    )
