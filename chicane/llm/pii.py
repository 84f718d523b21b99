"""Detect and redact PII, using rules for high-confidence formats and gradient-boosted trees for ambiguous ones.

Detection and redaction use only per-row column expressions, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from chicane.llm.columns import let, prefix_scan
from chicane.llm.corpus import document_id, text_or_empty
from chicane.llm.pii_candidates import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    PII_TYPES,
    CANDIDATE_RECOGNIZERS,
    extract_features,
    find_candidates,
)
from chicane.llm.pii_model import PiiModel, default_pii_model
from chicane.session import built_once

_CHUNK_CHARS = 4096


def find_personal_data(
    documents: DataFrame, model: PiiModel | None = None
) -> DataFrame:
    """Detect PII and return `doc_id`, `spans` and the `redacted` text for each input row.

    Each span has `start` and `end` offsets in code points, a `kind`, and `certain`, which is true for
    high-confidence rule matches and false for model-accepted candidates. Spans are sorted by start, then
    kind, and may overlap; a model-accepted span contained in another span is dropped. Each group of
    overlapping spans is replaced by a placeholder for the first span's kind, such as `[EMAIL]`.

    Null text has no spans and stays null. Each row is scanned independently and in full, so long texts,
    duplicates and null ids need no special handling. Other columns are ignored, and empty input yields
    empty output.
    """
    return _detect_and_redact(documents, document_id(), model)


def redact_personal_data(
    documents: DataFrame, model: PiiModel | None = None
) -> DataFrame:
    """Redact `text` as in `find_personal_data` and update `n_chars` on redacted rows, keeping all rows and columns."""
    scanned = _detect_and_redact(documents, struct("*").alias("row"), model)
    columns = {name: col("row")[name] for name in documents.columns} | {
        "text": col("redacted")
    }
    if "n_chars" in columns:
        redacted_length = length("redacted").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = when(size("spans") > 0, redacted_length).otherwise(
            columns["n_chars"]
        )
    return scanned.select(*(value.alias(name) for name, value in columns.items()))


def _detect_and_redact(
    documents: DataFrame, passthrough_col: Column, model: PiiModel | None
) -> DataFrame:
    model = model or default_pii_model(documents.sparkSession)
    rule_spans, candidates, spans, redacted = built_once(
        documents.sparkSession.sparkContext, _build_pii_expressions
    )
    input_df = documents.select(
        passthrough_col, col("text").cast("string").alias("text")
    )
    return (
        input_df.withColumns({"certain": rule_spans, "possible": candidates})
        .withColumn("accepted", model.accepted("possible"))
        .withColumn("spans", spans)
        .select(input_df.columns[0], "spans", redacted.alias("redacted"))
    )


def _build_pii_expressions() -> tuple[Column, Column, Column, Column]:
    candidates = transform(
        find_candidates(text_or_empty(), CANDIDATE_RECOGNIZERS),
        lambda span: span.withField("features", extract_features(span)),
    )
    redacted = when(
        size("spans") > 0, _redact_spans(col("text"), col("spans"))
    ).otherwise(col("text"))
    return (
        find_candidates(text_or_empty(), HIGH_CONFIDENCE_RECOGNIZERS),
        candidates,
        _select_spans(col("certain"), col("accepted")),
        redacted,
    )


def _with_previous_max_end(spans: Column) -> Column:
    """Add a `reach` field to each span in the array: the maximum `end` of the preceding spans, or 0 for the first."""

    def add_max_end(sorted_spans: Column) -> Column:
        running_max = concat(lit([0]), prefix_scan(sorted_spans["end"], greatest))
        return let(
            running_max,
            lambda max_ends: transform(
                sorted_spans, lambda span, i: span.withField("reach", max_ends[i])
            ),
        )

    return let(spans, add_max_end)


def _select_spans(rule_spans: Column, model_spans: Column) -> Column:
    def with_longest_first_keys(candidates: Column, from_model: bool) -> Column:
        def with_sort_keys(span: Column) -> Column:
            keys = (
                span.start.alias("start"),
                (-span.end).alias("back"),
                lit(from_model).alias("doubtful"),
            )
            return struct(*keys, span.kind.alias("kind"), span.end.alias("end"))

        return transform(candidates, with_sort_keys)

    def with_output_sort_keys(span: Column) -> Column:
        keys = span.start.alias("start"), array_position(
            lit(list(PII_TYPES)), span.kind
        ).alias("place")
        return struct(
            *keys,
            span.end.alias("end"),
            span.kind.alias("kind"),
            (~span.doubtful).alias("certain"),
        )

    spans = _with_previous_max_end(
        sort_array(
            concat(
                with_longest_first_keys(rule_spans, False),
                with_longest_first_keys(model_spans, True),
            )
        )
    )
    selected = F.filter(spans, lambda span: ~span.doubtful | (span.end > span.reach))
    return transform(
        sort_array(transform(selected, with_output_sort_keys)),
        lambda span: span.dropFields("place"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is chunked first because `substring` scans from the start of its input."""

    def redact_chunks(chunks: Column) -> Column:
        def render_gap_and_placeholder(span: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / _CHUNK_CHARS).cast("int")
                for offset in (span.reach, span.start)
            )
            chunk_text = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            gap_text = substring(
                chunk_text,
                span.reach - first_chunk * _CHUNK_CHARS + 1,
                span.start - span.reach,
            )
            return when(
                span.start >= span.reach,
                concat(gap_text, lit("["), upper(span.kind), lit("]")),
            )

        return array_join(
            transform(_with_previous_max_end(spans), render_gap_and_placeholder), ""
        )

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return concat(let(chunks, redact_chunks), substr(text, array_max(spans["end"]) + 1))
