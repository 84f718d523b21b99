"""Chat formatting by prefix-target expansion: each assistant turn becomes a separate training example.

An example is the conversation up to and including one reply, and the loss mask covers only that
reply's text. Each conversation is rendered once, and its examples are prefixes of the rendered text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    inline,
    left,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from chicane.llm.columns import let
from chicane.llm.corpus import text_or_empty
from chicane.operators.combine import union_all

# Opening and closing markers for each role. Other roles use `NAMED_MARKERS`, which also delimit the role name.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
NAMED_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
BOS_TOKEN = "<s>"

EXAMPLES_PER_BLOCK = 64

_CONTROL_TOKENS = (
    BOS_TOKEN,
    *(marker for pair in MARKERS.values() for marker in pair),
    *NAMED_MARKERS,
)
_CONTROL_SUFFIX_PATTERN = "|".join(re.escape(token[1:]) for token in _CONTROL_TOKENS)
_OPENING_MARKER_PATTERN = "|".join(
    re.escape(marker)
    for marker in (*(pair[0] for pair in MARKERS.values()), NAMED_MARKERS[0])
)


def escape(text: Column) -> Column:
    """Escape control tokens with a backslash after the first character. Already escaped tokens get one more."""
    return regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def expand_replies(
    turns: DataFrame, examples_per_block: int = EXAMPLES_PER_BLOCK
) -> DataFrame:
    """Build one training example per assistant turn from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has `conv_id`, `n_turns`, the formatted `text`, and a loss mask from `loss_start` to
    `loss_end` (exclusive) in code points. The example flagged `last` contains all turns. If the final
    turn is not a reply, this is an extra example with an empty mask and `trainable` set to false, so
    that no turn is silently dropped.

    Turns are ordered by `turn` (nulls last), then by role and text. A null role or text is treated as
    empty, duplicate rows count as separate turns, and rows with a null `conv_id` form one conversation.
    Other columns are ignored, and empty input produces empty output. A conversation must fit in one
    string, since its last example contains all of it. The combined examples are far larger, so they
    are generated in blocks across multiple tasks.
    """
    return union_all(_short_and_long_examples(turns, examples_per_block))


def audit_expansion(
    turns: DataFrame, examples_per_block: int = EXAMPLES_PER_BLOCK
) -> DataFrame:
    """Run `audit_examples` on the output of `expand_replies`, without reshuffling short conversations."""
    return union_all(
        map(audit_examples, _short_and_long_examples(turns, examples_per_block))
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with a `role` and unescaped `text`."""
    control_pattern = "|".join(map(re.escape, _CONTROL_TOKENS))

    def parse_turn(segment: Column) -> Column:
        fields = split(segment, control_pattern)
        known_roles = (
            when(segment.startswith(open_marker), role)
            for role, (open_marker, _) in MARKERS.items()
        )
        role = coalesce(*known_roles, unescape(fields[1]))
        return struct(
            role.alias("role"), unescape(element_at(fields, -2)).alias("text")
        )

    return transform(
        F.filter(
            split(text, f"(?={_OPENING_MARKER_PATTERN})"),
            lambda segment: segment != BOS_TOKEN,
        ),
        parse_turn,
    )


def masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return unescape(substring("text", start + 1, end - start))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples into per-conversation counts and checksums for reconciliation with the source.

    `n_turns` and `turns_sha256` describe the longest example, with each turn serialised as role,
    newline, text, newline. `loss_chars` and `loss_sha256` describe all masked text, in order.
    """
    serialized_turns = transform(
        parse_turns(col("text")),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    turn_stats = let(
        serialized_turns,
        lambda turns: struct(size(turns), sha2(array_join(turns, ""), 256)),
    )
    conversation_stats = when(
        col("last"), turn_stats.cast("struct<n_turns: long, turns_sha256: string>")
    )
    replies = sort_array(collect_list(struct("n_turns", masked_text().alias("reply"))))[
        "reply"
    ]
    conversations = examples.groupBy("conv_id").agg(
        F.max(conversation_stats).alias("whole"),
        array_join(replies, "").alias("masked"),
        F.sum(length("text")).alias("formatted_chars"),
        count_if("trainable").alias("n_examples"),
    )
    loss_stats = length("masked").cast("long").alias("loss_chars"), sha2(
        "masked", 256
    ).alias("loss_sha256")
    return conversations.select(
        "conv_id", "whole.*", *loss_stats, "formatted_chars", "n_examples"
    )


def _short_and_long_examples(
    turns: DataFrame, examples_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return examples for single-block conversations (still partitioned by `conv_id`) and for multi-block ones."""
    role = coalesce(col("role").cast("string"), lit(""))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    ).repartition("conv_id")
    full_window = _turn_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = rows.withColumn(
        "is_long",
        count_if(col("role") == "assistant").over(full_window) > examples_per_block,
    )

    block_start = explode(
        sequence(lit(1), size("targets"), lit(examples_per_block))
    ).alias("first")
    blocks = _build_transcripts(rows.where("is_long")).select("*", block_start)
    blocks = blocks.withColumn(
        "targets", F.slice("targets", "first", examples_per_block)
    )
    return _expand_prefixes(
        _build_transcripts(rows.where("NOT is_long"))
    ), _expand_prefixes(blocks.repartition("conv_id", "first"))


def _turn_order_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")


def _build_transcripts(turns: DataFrame) -> DataFrame:
    """Return one row per conversation with its turn count, formatted `transcript` and example `targets`."""
    fallback = array(
        concat(lit(NAMED_MARKERS[0]), escape("role"), lit(NAMED_MARKERS[1])),
        lit(NAMED_MARKERS[2]),
    )
    markers = coalesce(
        *(when(col("role") == name, lit(list(pair))) for name, pair in MARKERS.items()),
        fallback,
    )
    open_marker = col("markers")[0]
    close_marker = col("markers")[1]
    rendered = turns.withColumn("markers", markers).withColumn(
        "rendered", concat(open_marker, escape("text"), close_marker)
    )

    end = len(BOS_TOKEN) + F.sum(length("rendered")).over(
        _turn_order_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumns(
        {"n_turns": row_number().over(_turn_order_window()).cast("long"), "end": end}
    )
    is_reply = col("role") == "assistant"
    loss_start = col("end") - length("rendered") + length(open_marker)
    reply_target = _target_struct(
        col("n_turns"),
        col("end"),
        loss_start,
        col("end") - length(close_marker),
        trainable=True,
    )
    empty_target = _target_struct(
        F.max("n_turns"), F.max("end"), F.max("end"), F.max("end"), trainable=False
    )
    full_text = array_join(
        sort_array(collect_list(struct("n_turns", "rendered")))["rendered"], ""
    )
    trailing_targets = array_compact(
        array(when(~max_by(is_reply, "n_turns"), empty_target))
    )
    return with_offsets.groupBy("conv_id").agg(
        count("*").alias("all_turns"),
        concat(lit(BOS_TOKEN), full_text).alias("transcript"),
        concat(
            sort_array(collect_list(when(is_reply, reply_target))), trailing_targets
        ).alias("targets"),
    )


def _expand_prefixes(transcripts: DataFrame) -> DataFrame:
    examples = transcripts.select(
        "conv_id", "all_turns", "transcript", inline("targets")
    )
    text = left("transcript", col("end").cast("int")).alias("text")
    is_last = (col("n_turns") == col("all_turns")).alias("last")
    return examples.select(
        "conv_id", "n_turns", text, "loss_start", "loss_end", "trainable", is_last
    )


def _target_struct(
    n_turns: Column, end: Column, loss_start: Column, loss_end: Column, trainable: bool
) -> Column:
    fields = {
        "n_turns": n_turns,
        "end": end,
        "loss_start": loss_start,
        "loss_end": loss_end,
    }
    return struct(
        *(value.alias(name) for name, value in fields.items()),
        lit(trainable).alias("trainable"),
    )
