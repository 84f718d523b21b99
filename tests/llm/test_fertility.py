import base64
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit
from sentencepiece import SentencePieceProcessor

from chicane.llm import jobs
from chicane.llm.corpus import read_documents
from chicane.llm.fertility import QUALITY_BOUNDS, drop_low_quality, evaluate_quality
from chicane.llm.vocabulary import read_vocabulary
from tests.llm.corpora import (
    PROSE,
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    to_multiset,
)

GREEK = (
    "Η επιτροπή συνεδρίασε την Τρίτη για να συζητήσει τον νέο προϋπολογισμό και παρότι αρκετά μέλη "
    "διαφώνησαν για τις λεπτομέρειες τελικά ενέκριναν το σχέδιο."
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def expected_base_measures(doc_id, text):
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_word_metrics_match_reference_implementation(spark, small_dir):
    rows = [
        tuple(row)
        for row in read_documents(spark, small_dir).select("doc_id", "text").collect()
    ]
    rows += [
        *make_edge_case_rows(),
        (5, "a " * 9),
        (6, "x\n \nx\r\nx\n \n<#>"),
        (7, f"{PROSE} {PROSE[:60]}"),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert to_multiset(
        evaluate_quality(make_documents(spark, rows)).select(*columns)
    ) == to_multiset(expected_base_measures(*row) for row in rows)


def test_token_metrics_match_full_text_tokenization(spark):
    text = f"{PROSE} 𓀀 naïve"
    tokenizer = SentencePieceProcessor(
        model_proto=read_vocabulary("piece_bpe_32k.model")
    )
    ids = tokenizer.encode(text)
    actual = evaluate_quality(make_documents(spark, [(1, text)])).first()
    assert actual.n_tokens == len(ids)
    assert actual.chars_per_token == pytest.approx(
        len(text.replace(" ", "")) / len(ids)
    )
    assert actual.byte_fallback_share == pytest.approx(4 / len(ids))
    probabilities = [count / len(ids) for count in Counter(ids).values()]
    assert actual.token_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in probabilities)
    )


def test_each_metric_rejects_its_noise_type(spark):
    rng = random.Random(1)
    # Deliberately corrupted synthetic texts, keyed by the expected rejection reason.
    texts = {
        "chars_per_token": " ".join(
            rng.choices(["insurance", "mortgage", "investment", "consultant"], k=40)
        ),
        "chars_per_multilingual_token": " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(40)
        ),
        "byte_fallback_share": PROSE.replace(" the ", " \ue000\ue001 "),
        "token_entropy": " ".join(
            rng.choices(["buy", "cheap", "watch", "now", "here"], k=60)
        ),
        "script": " ".join(map(str, range(40))),
    }
    actual = (
        evaluate_quality(make_documents(spark, list(enumerate(texts.values()))))
        .orderBy("doc_id")
        .collect()
    )
    for reason, row in zip(texts, actual):
        assert reason in row.reasons and not row.base_failed and not row.kept


def test_bounds_are_selected_by_language_with_script_fallback(spark):
    df = make_documents(spark, [(0, PROSE), (1, PROSE), (2, PROSE), (3, GREEK)])
    df = df.withColumn("lang", lit(["xx", "yy", None, "xx"])[col("doc_id")])
    actual = (
        evaluate_quality(df, {**QUALITY_BOUNDS, "xx-Latin": QUALITY_BOUNDS["Greek"]})
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [False, True, True, True]
    assert (
        actual[3].script == "Greek"
        and actual[3].chars_per_token < QUALITY_BOUNDS["Latin"].chars_per_token[0]
    )


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    joined_df = jobs.fertility_quality(spark, medium_dir).join(labels_df, "doc_id")
    pass_rates = dict(
        joined_df.where("n_words >= 20")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.4


def test_filter_preserves_columns_and_evaluates_udf_once_without_shuffle(
    spark, small_dir
):
    df = make_documents(spark, make_edge_case_rows()[:-1])
    filtered_df = drop_low_quality(df)
    assert filtered_df.dtypes == df.dtypes and to_multiset(filtered_df) == to_multiset(
        df.where(col("text") == PROSE)
    )
    assert drop_low_quality(make_documents(spark, []).drop("lang")).count() == 0
    plan = get_executed_plan(drop_low_quality(read_documents(spark, small_dir)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
