import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql.functions import col, lit

from chicane.llm import jobs
from chicane.llm.chat import (
    audit_examples,
    audit_expansion,
    escape,
    expand_replies,
    masked_text,
    parse_turns,
    unescape,
)
from tests.llm.corpora import id_order, get_executed_plan, to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# Synthetic chat turns: special tokens, nulls, ties, a duplicate row, unusual roles and a conversation with no reply.
EDGE_CASE_TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<\\/s> [REPLY] 😀 ["),
    (1, 2, "user", "thanks"),
    (2, None, "assistant", None),
    (2, 5, None, "no role"),
    (2, 5, "[TEXT]", ""),
    (2, 1, "assistant", "first\n"),
    (3, 0, "assistant", "twice"),
    (3, 0, "assistant", "twice"),
    (4, 0, "system", "alone"),
    (None, 1, "assistant", "long " * 100_000),
    (None, 0, "tool", "{}"),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def group_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (id_order(row[1]), row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def test_each_reply_becomes_an_example_with_all_preceding_turns(spark):
    # Synthetic conversation.
    rows = [
        (1, 3, "user", "And?"),
        (1, 0, "system", "Be kind"),
        (1, 2, "assistant", "Hi"),
        (1, 1, "user", "Yo"),
    ]
    examples_df = expand_replies(
        spark.createDataFrame([*rows, (1, 4, "assistant", "Bye")], TURNS_SCHEMA)
    )
    first, second = examples_df.orderBy("n_turns").collect()
    assert first.text == "<s>[SYS]Be kind[/SYS][INST]Yo[/INST][REPLY]Hi</s>"
    assert second.text == first.text + "[INST]And?[/INST][REPLY]Bye</s>"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hi",
        "Bye",
    ]
    assert [(row.n_turns, row.trainable, row.last) for row in (first, second)] == [
        (3, True, False),
        (5, True, True),
    ]


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = EDGE_CASE_TURNS + [
        (9, turn, ("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(41)
    ]
    conflicting_columns = dict.fromkeys(
        ("n_turns", "end", "rendered", "markers", "targets"), lit("extra")
    )
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    examples_df = expand_replies(turns_df, examples_per_block=4)
    conversations = group_conversations(rows)
    for row in examples_df.withColumns(
        {"turns": parse_turns(col("text")), "masked": masked_text()}
    ).collect():
        assert row.turns == conversations[row.conv_id][: row.n_turns]
        assert row.trainable == (row.turns[-1].role == "assistant")
        assert row.masked == row.turns[-1].text * row.trainable

    expected = []
    for conv_id, turns in conversations.items():
        replies = [text for role, text in turns if role == "assistant"]
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        expected.append(
            (
                conv_id,
                len(turns),
                digest,
                sum(map(len, replies)),
                sha256("".join(replies)),
                len(replies),
            )
        )
    assert to_multiset(
        audit_examples(examples_df).drop("formatted_chars")
    ) == to_multiset(expected)
    assert to_multiset(audit_expansion(turns_df, examples_per_block=4)) == to_multiset(
        audit_examples(examples_df)
    )


def test_short_conversations_are_shuffled_once(spark, small_dir):
    plan = get_executed_plan(
        audit_expansion(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_escaping_round_trips_and_leaves_no_special_tokens(spark):
    rng = random.Random(0)
    fragments = ["<", "[", "\\", "/", "s>", "INST]", "</s>", "[REPLY]", "$1", "a"]
    texts = [("".join(rng.choices(fragments, k=6)),) for _ in range(3000)] + [
        ("a[0] < b\\n",)
    ]
    df = spark.createDataFrame(texts, "text string")
    actual = df.select(
        "text", escape(col("text")), unescape(escape(col("text")))
    ).collect()
    assert all(
        unescaped == text and not re.search(r"</?s>|\[/?INST]|\[REPLY]", escaped)
        for text, escaped, unescaped in actual
    )
    assert actual[-1][1] == actual[-1][0]


def test_handles_empty_input_and_uses_no_python_udfs(spark, small_dir):
    assert (
        audit_examples(expand_replies(spark.createDataFrame([], TURNS_SCHEMA))).count()
        == 0
    )
    assert not re.search(
        "Python|Arrow", get_executed_plan(jobs.chat_examples(spark, small_dir))
    )
