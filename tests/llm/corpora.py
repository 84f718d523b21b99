"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "spans",
    "text_hash",
    "id_rank",
    "content",
    "digest",
    "bucket",
    "node",
    "class",
    "start",
    "length",
    "ids",
    "shard",
    "measures",
    "n_words",
    "script",
    "certain",
    "possible",
    "redacted",
    "sentences",
    "key",
    "a.b",
)

PROSE = (
    "The committee met on Tuesday to discuss the new budget, and although several members disagreed about the "
    "details, they finally approved the plan after a long debate that lasted well into the evening."
)


def make_documents(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, adding `n_chars`, a null `lang` and conflicting columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(num_partitions)
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return df.withColumns(
        metadata_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def make_random_words(
    rng: random.Random, count: int, vocabulary: int = 5000
) -> list[str]:
    return [
        f"w{rng.randrange(vocabulary)}" + "é" * (rng.random() < 0.1)
        for _ in range(count)
    ]


def make_edge_case_rows() -> Rows:
    """Build rows covering null or duplicate ids, null/empty/blank texts, a duplicate row, Unicode and a long text."""
    long_text = " ".join(make_random_words(random.Random(7), 60_000))
    return [
        (1, PROSE),
        (1, PROSE),
        (1, "the same id with another text"),
        (None, PROSE),
        (None, "no id"),
        (None, None),
        (2, None),
        (3, ""),
        (4, " \t\n\x0b\x0c\r"),
        (-5, "naïve 😀 e\u0301 \x00 ▁ 漢字\u00a0x\u2028y"),
        (2**62, long_text),
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
