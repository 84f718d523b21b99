"""Document quality filters based on tokeniser fertility.

Prose produces long, varied tokens. Noise, markup and broken encodings produce short tokens or raw
bytes, and spam has few distinct tokens. Each document is scored independently, so no shuffle is
needed and its result doesn't depend on the rest of the corpus.
"""

from __future__ import annotations

import base64
import sys
from collections import Counter
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lower,
    map_from_arrays,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from chicane.llm.arrays import slice_batches, window_hashes
from chicane.llm.corpus import document_id, prepare_workers, text_or_empty
from chicane.llm.vocabulary import ID_TYPE, WordEncoder, read_vocabulary, load_cached


class QualityBounds(NamedTuple):
    """Inclusive lower and upper bounds for each quality metric."""

    chars_per_token: tuple[float, float]
    chars_per_multilingual_token: tuple[float, float]
    byte_fallback_share: tuple[float, float]
    token_entropy: tuple[float, float] = (3.5, 13.0)


# Bounds per script, with tighter overrides per language and script. Bounds are wider for scripts with
# poor vocabulary coverage, so that low-resource languages aren't penalised.
QUALITY_BOUNDS: Mapping[str, QualityBounds] = {
    "en-Latin": QualityBounds((1.8, 6.5), (2.0, 6.5), (0.0, 0.05)),
    "de-Latin": QualityBounds((1.8, 6.0), (2.0, 6.0), (0.0, 0.05)),
    "es-Latin": QualityBounds((1.6, 6.0), (1.9, 6.0), (0.0, 0.05)),
    "fr-Latin": QualityBounds((1.6, 6.0), (1.75, 6.0), (0.0, 0.05)),
    "Latin": QualityBounds((1.0, 6.5), (1.4, 6.5), (0.0, 0.2)),
    "Cyrillic": QualityBounds((1.1, 5.5), (1.2, 6.0), (0.0, 0.2)),
    "Greek": QualityBounds((0.6, 3.0), (0.8, 5.0), (0.0, 0.3)),
    "Arabic": QualityBounds((0.6, 3.0), (0.8, 5.0), (0.0, 0.3)),
    "Hebrew": QualityBounds((0.6, 3.0), (0.8, 5.0), (0.0, 0.3)),
    "Devanagari": QualityBounds((0.5, 3.0), (0.5, 4.0), (0.0, 0.4)),
    "Han": QualityBounds((0.5, 2.5), (0.5, 3.0), (0.0, 0.6)),
    "Hiragana": QualityBounds((0.5, 2.5), (0.7, 3.5), (0.0, 0.5)),
    "Hangul": QualityBounds((0.4, 2.5), (0.6, 3.0), (0.0, 0.6)),
    "Other": QualityBounds((0.25, 6.5), (0.25, 6.5), (0.0, 1.0), (3.0, 13.0)),
}

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_SCRIPTS = (
    "Other",
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Han",
    "Hiragana",
    "Hangul",
)
# Pre-tokenisation pattern for the byte-level vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_METRICS_TYPE = pa.struct(
    {
        **dict.fromkeys(
            (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "n_tokens",
            ),
            pa.int64(),
        ),
        **dict.fromkeys(QualityBounds._fields, pa.float64()),
        "script": pa.string(),
    }
)


def evaluate_quality(
    documents: DataFrame,
    bounds: Mapping[str, QualityBounds] = QUALITY_BOUNDS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return `doc_id`, quality metrics, `base_failed`, rejection `reasons` and `kept` for each input row.

    Text is split on ASCII whitespace, and only the resulting words are tokenised. Characters per token
    are computed with both a SentencePiece and a multilingual byte-level vocabulary; the byte-fallback
    share and token entropy (in bits) use SentencePiece only. A document is checked against the bounds
    for `<lang>-<script>`, falling back to those for its dominant script. It is rejected if it has no
    letters or no bounds apply. `base_failed` means too few words, or too many in repeated n-grams.

    Null or blank text has no words and null ratios, and is rejected. If `lang` is null or missing, the
    script's bounds apply. Each row is evaluated independently and in full, so long texts, duplicates
    and null ids need no special handling. Other columns are ignored, and empty input produces empty output.
    """
    return _with_quality_checks(documents, document_id(), bounds, tokenizer_dir)


def drop_low_quality(
    documents: DataFrame,
    bounds: Mapping[str, QualityBounds] = QUALITY_BOUNDS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    return (
        _with_quality_checks(documents, struct("*").alias("row"), bounds, tokenizer_dir)
        .where("kept")
        .select("row.*")
    )


def _with_quality_checks(
    documents: DataFrame,
    passthrough: Column,
    bounds: Mapping[str, QualityBounds],
    tokenizer_dir: str | None,
) -> DataFrame:
    prepare_workers(documents.sparkSession)
    sp_model = read_vocabulary("piece_bpe_32k.model", tokenizer_dir)
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)

    @arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        calculator = load_cached(_TextMetricsCalculator, sp_model, ranks)
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            [
                calculator.measure(text)
                for batch in batches
                for text in batch["text"].to_pylist()
            ],
            _METRICS_TYPE,
        )

    # Mark the UDF as nondeterministic so that a filter on its result isn't pushed down, which would evaluate it twice.
    metrics = compute_metrics.asNondeterministic()(text_or_empty().cast("binary"))
    lang = col("lang") if "lang" in documents.columns else lit(None)
    with_metrics = documents.select(
        passthrough, lang.cast("string").alias("lang"), metrics.alias("measures")
    )

    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return (
        with_metrics.select(with_metrics.columns[0], "lang", "measures.*")
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn("reasons", _violated_bounds(bounds))
        .withColumn("kept", ~col("base_failed") & (size("reasons") == 0))
        .drop("lang")
    )


def _violated_bounds(bounds: Mapping[str, QualityBounds]) -> Column:
    """Return the names of the metrics that are out of bounds, or `script` if no bounds apply."""
    limits = [
        [[float(limit) for limit in interval] for interval in entry]
        for entry in bounds.values()
    ]
    bounds_map = map_from_arrays(lit(list(bounds)), lit(limits))
    lang_script_key = concat(lower("lang"), lit("-"), "script")
    row_bounds = coalesce(
        try_element_at(bounds_map, lang_script_key),
        try_element_at(bounds_map, "script"),
    )
    violations = [
        when(~col(name).between(row_bounds[i][0], row_bounds[i][1]), name)
        for i, name in enumerate(QualityBounds._fields)
    ]
    return array_compact(array(when(row_bounds.isNull(), "script"), *violations))


class _TextMetricsCalculator:
    """Computes text metrics. Caches each word's token ids from both vocabularies together, offsetting the byte-level ids."""

    def __init__(self, model: bytes, ranks: bytes) -> None:
        sp_tokenizer = SentencePieceProcessor(model_proto=model)
        self._piece_count = len(sp_tokenizer)
        self._is_byte = np.array(
            [sp_tokenizer.is_byte(piece_id) for piece_id in range(len(sp_tokenizer))]
        )
        entries = map(bytes.split, ranks.splitlines())
        offset_ranks = {
            base64.b64decode(token): int(rank) + len(sp_tokenizer)
            for token, rank in entries
        }
        byte_tokenizer = tiktoken.Encoding(
            "bytes",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=offset_ranks,
            special_tokens={},
        )
        self._encoder = WordEncoder(
            lambda word: sp_tokenizer.encode(word)
            + byte_tokenizer.encode_ordinary(word)
        )

    def measure(self, text: bytes) -> dict:
        words = text.split()
        code_points = np.frombuffer(
            b"".join(words).decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        lines = [line for line in text.split(b"\n") if line.strip()]
        script_counts = np.bincount(
            _script_codes()[code_points], minlength=len(_SCRIPTS) + 1
        )[1:]
        return {
            "n_words": len(words),
            "word_chars": len(code_points),
            "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "script": _SCRIPTS[script_counts.argmax()] if script_counts.any() else None,
            **(self._fertility(words, len(code_points)) if words else {"n_tokens": 0}),
            "n_repeat_words": _count_repeated_words(words),
        }

    def _fertility(self, words: list[bytes], n_chars: int) -> dict:
        token_ids = np.frombuffer(self._encoder.ids(words), ID_TYPE)
        piece_ids = token_ids[token_ids < self._piece_count]
        unique_ids, counts = np.unique(piece_ids, return_counts=True)
        probabilities = counts / len(piece_ids)
        return {
            "n_tokens": len(piece_ids),
            "chars_per_token": n_chars / len(piece_ids),
            "chars_per_multilingual_token": n_chars / (len(token_ids) - len(piece_ids)),
            "byte_fallback_share": counts[self._is_byte[unique_ids]].sum()
            / len(piece_ids),
            "token_entropy": abs((probabilities * np.log2(probabilities)).sum()),
        }


@cache
def _script_codes() -> np.ndarray:
    """Build a lookup table from code point to 1-based index in `_SCRIPTS`, with 0 for non-letters."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    codes = np.zeros(len(all_chars), np.uint8)
    for code, script in enumerate(_SCRIPTS, start=1):
        letter_pattern = (
            r"\p{L}+" if script == "Other" else rf"(?V1)[\p{{L}}&&\p{{{script}}}]+"
        )
        for match in regex.finditer(letter_pattern, all_chars):
            codes[match.start() : match.end()] = code
    return codes


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash and verified by exact comparison."""
    hashes = window_hashes(
        np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64),
        REPEAT_WINDOW,
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    ngrams = [tuple(words[start : start + REPEAT_WINDOW]) for start in candidate_starts]
    counts = Counter(ngrams)
    starts = [
        start for start, ngram in zip(candidate_starts, ngrams) if counts[ngram] > 1
    ]
    return int(np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW).sum())
