"""All addresses, numbers and names in this file are synthetic test data."""

import hashlib
import random
import re

from pyspark.sql.functions import avg, size

from chicane.llm import jobs
from chicane.llm.corpus import read_documents
from chicane.llm.pii import find_personal_data, redact_personal_data
from chicane.llm.pii_examples import generate_synthetic_examples
from chicane.llm.pii_model import PiiModel, fit_pii_model
from chicane.sources.storage import materialize
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    to_multiset,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_high_confidence_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def redacted(text, spans):
    parts, max_end = [], 0
    for kind, start, end in spans:
        if start >= max_end:
            parts += text[max_end:start], f"[{kind.upper()}]"
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]


def test_high_confidence_spans_and_redactions_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "1.2.3.4",
        "0255",
        "256",
        "+1 (202) 555-0143",
        "4111111111111111",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(2000)] + [
        " é ".join(rng.choices(parts, k=9000))
    ]
    actual = (
        find_personal_data(
            make_documents(spark, list(enumerate(texts))), PiiModel("0", {})
        )
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, actual, strict=True):
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == expected_high_confidence_spans(text)
        assert row.redacted == redacted(text, expected_high_confidence_spans(text))


def test_detects_pii_in_sample_corpus_without_udfs_or_shuffles(spark, medium_dir):
    pii_df = jobs.personal_data(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange|UDF", get_executed_plan(pii_df))
    for row in pii_df.join(read_documents(spark, medium_dir), "doc_id").collect():
        spans = expected_high_confidence_spans(row.text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        # A card number next to other digits fails the high-confidence rule, so only the model can detect it.
        card_spans = {
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b\d{16}\b", row.text)
            if passes_luhn(match[0])
        }
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert set(row.spans.split(",")) - {""} == {*serialized_spans, *card_spans}
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]


def test_classifies_ambiguous_spans_by_format_and_context(spark):
    cases = {
        "You can call us at 2025550143 today.": "You can call us at [PHONE] today.",
        "The office, (202) 555-0143, is closed.": "The office, [PHONE], is closed.",
        "Robin was born 12.04.1987 in a village.": "Robin was born [BIRTH_DATE] in a village.",
        "My SSN is 078-05-1120.": "My SSN is [NATIONAL_ID].",
        "Pay to GB82 WEST 1234 5698 7654 32 now": "Pay to [IBAN] now",
        "Ask robin [at] example [dot] com.": "Ask [EMAIL].",
        "It reads 4111.1111.1111.1111": "It reads [CARD]",
        "from 2001:db8:85a3::8a2e:370:7334 again": "from [IP] again",
        "I live at 12 Mill Lane, upstairs": "I live at [ADDRESS], upstairs",
        "Dear Robin Ashgrove, ask Dr. Ulla Östberg-Lind.": "Dear [NAME], ask Dr. [NAME].",
        "Hola, me llamo Íñigo Valcera Soto": "Hola, me llamo [NAME]",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped.",
        "The law passed on 12.04.1987 in a hurry.",
        "We met at 12:30:45.",
        "It reads 4111.1111.1111.1112",
        "Have a look at example.org",
        "From 1939-1945 it cost 12.50 or 1 200 300.",
        "The Western Railway runs its programs in Port Ashgrove.",
        "It names Port Ashgrove twice.",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    actual = (
        find_personal_data(make_documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in actual] == list(cases.values())


def test_recall_and_false_positive_rate_on_held_out_examples(spark):
    holdout_df = materialize(
        generate_synthetic_examples(spark, 8000).subtract(
            generate_synthetic_examples(spark)
        )
    )
    labelled_df = holdout_df.select(size("spans").alias("doc_id"), "text")
    detection_rate = avg((size("spans") > 0).cast("int"))
    rate_by_label = dict(
        find_personal_data(labelled_df).groupBy("doc_id").agg(detection_rate).collect()
    )
    assert rate_by_label[1] > 0.95 and rate_by_label[0] < 0.03


def test_fitted_model_learns_custom_labels(spark):
    rows = [(f"order {n}", [("phone", 6, 16)]) for n in range(2025550100, 2025550160)]
    rows += [(f"phone {n}", None) for n in range(2025550100, 2025550160)]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    model = fit_pii_model(labelled_df, max_examples=100, trees=2, depth=2)
    pii_df = find_personal_data(
        make_documents(spark, [(1, "order 3035550199"), (2, "phone 3035550199")]), model
    )
    assert to_multiset(pii_df.select("redacted")) == to_multiset(
        [("order [PHONE]",), ("phone 3035550199",)]
    )


def test_redaction_preserves_edge_case_rows_and_long_non_pii_texts(spark):
    long_texts = ["1" * 200_000, "1 " * 100_000, "a" * 200_000, "+1" + "(" * 100_000]
    documents_df = make_documents(
        spark,
        [
            *make_edge_case_rows(),
            *enumerate(long_texts, 10),
            (20, "x a@b" + ".c" * 100_000),
        ],
    )
    redacted_df = redact_personal_data(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    assert [
        row[:4] for row in to_multiset(redacted_df) - to_multiset(documents_df)
    ] == [(20, "x [EMAIL]", None, 9)]
    assert (
        redacted_df.count() == documents_df.count()
        and redact_personal_data(make_documents(spark, [])).count() == 0
    )
