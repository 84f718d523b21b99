"""Find candidate PII spans and extract their format and context features.

Patterns use possessive quantifiers and start only at the boundary of a character run, so matching takes
linear time and constant stack space on any input. Offsets are zero-based code points, end-exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from chicane.llm.columns import let, prefix_scan

PII_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "birth_date",
    "address",
    "name",
)
CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check whether a string's digits pass the Luhn checksum used by card numbers."""
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    weighted = transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        aggregate(weighted, lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int"))
        % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Check whether a string passes the IBAN mod-97 checksum."""
    rotated = regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    numbers = transform(
        regexp_extract_all(rotated, lit("[0-9A-Z]"), 0),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


class PatternRecognizer(NamedTuple):
    """A regex and optional validator for one PII type.

    Matches are leftmost and non-overlapping, but may overlap those of another recognizer.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda value: lit(True)


# Formats treated as PII regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PatternRecognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
    ),
    PatternRecognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: length(_extract_digits(value)).between(14, 19)
        & passes_luhn(value),
    ),
    PatternRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)

# Ambiguous formats. These patterns favour recall and rely on the model to reject false positives.
_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"
_TITLES = "Mrs?|Ms|Dr|Prof|Dear|Patient|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
CANDIDATE_RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| @ | at )[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,4}+",
    ),
    PatternRecognizer(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])"
    ),
    PatternRecognizer("card", r"\d(?<![\w+.-]\d)\d{3}(?:[ .-]?\d{4}){3}(?!\w)"),
    PatternRecognizer(
        "phone", r"[(\d](?<![\w+.].)\d{1,4}+\)?(?:[ ./-]?\d{2,8}+){1,4}+(?!\w)"
    ),
    PatternRecognizer("national_id", r"\d(?<!\w\d)\d{2}[ -]?\d{2}[ -]?\d{4}(?!\w)"),
    PatternRecognizer(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    PatternRecognizer(
        "birth_date", r"\d(?<![\w.]\d)(?:\d?[./-]\d\d?[./-]\d{4}|\d{3}-\d\d-\d\d)(?!\w)"
    ),
    PatternRecognizer(
        "address",
        rf"\d(?<!\w\d)\d{{0,4}}+(?: {_CAPITALISED}){{1,3}} (?:{_STREET_TYPES})\b",
    ),
    PatternRecognizer(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}) ){_CAPITALISED}(?:[ -]{_CAPITALISED}){{1,3}}+",
    ),
)

# Context keywords that indicate a PII type when they appear shortly before a span (English, German, French, Spanish).
_CONTEXT_PATTERNS = {
    "email": "mail|contact|kontakt|write|reach|courriel|correo",
    "ip": r"\bip|host|client|logged|connect",
    "card": "card|visa|amex|karte|carte|tarjeta|pay",
    "phone": r"phone|\bt[eé]l|call|mobil|m[oó]vil|cell|fax|dial|reach|contact|whatsapp",
    "national_id": r"\bssn|social security|passport|national id|tax id|ausweis|\bdni",
    "iban": "iban|account|konto|compte|cuenta|transfer|bank",
    "birth_date": r"born|birth|\bdob|gebo|gebu|naissance|\bnée? le|naci",
    "address": "live|address|adresse|direcci|resid|deliver|ship|home",
    "name": rf"(?<!\p{{L}})(?:{_TITLES.lower()}|name(?: is)?|signed by|regards|heiße|appelle|llamo)[.:,]?\s+$",
}
# Prefilter pattern per PII type; the default is any digit. One cheap scan can skip several expensive ones.
_HINTS = {"email": r"[@\[(]| at ", "name": r"\p{Lu}"}
# Preceding labels and trailing units that indicate a number is not PII.
_NON_PII_LABELS = r"order|invoice|serial|isbn|version|build|ticket|part|sku|model|tracking|\bref|release|total|updated|#"
_UNITS = r"^ ?(?:%|[€$£]|(?:km|kg|ms|[kmg]b|usd|eur|euros|dollars|people|units|views|times|bytes|utc|[ap]m)\b)"
_CANDIDATES_TYPE = "array<struct<kind: string, start: int, end: int, value: string, before: string, after: string>>"


def find_candidates(text: Column, recognizers: tuple[PatternRecognizer, ...]) -> Column:
    """Return the valid matches of all recognizers: `kind`, `start`, `end`, `value`, and `before` and `after` context."""
    matches_by_prefilter: dict[str, list[Column]] = {}
    for recognizer in recognizers:
        matches_by_prefilter.setdefault(
            _HINTS.get(recognizer.kind, "[0-9]"), []
        ).append(_find_matches(text, recognizer))
    groups = (
        when(text.rlike(prefilter), concat(*matches))
        for prefilter, matches in matches_by_prefilter.items()
    )
    return concat(
        *(group.otherwise(array().cast(_CANDIDATES_TYPE)) for group in groups)
    )


def extract_features(candidate: Column) -> Column:
    """Return a candidate's feature vector as an array of doubles."""
    value = candidate["value"]
    kind = candidate["kind"]
    before = lower(candidate["before"])
    after = lower(candidate["after"])
    has_context_keyword = coalesce(
        *(
            when(kind == name, before.rlike(pattern))
            for name, pattern in _CONTEXT_PATTERNS.items()
        )
    )
    checksum_valid = (
        when(kind == "card", passes_luhn(value))
        .when(kind == "iban", passes_mod_97(value))
        .otherwise(False)
    )
    features = [
        *(kind == name for name in PII_TYPES),
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit(r"\w+")),
        checksum_valid,
        value.rlike(r"[\[(]| dot "),
        value.startswith("0"),
        value.rlike(r"^\d{3}([.-])\d{2,3}\1\d{4}$"),
        has_context_keyword,
        before.rlike(_NON_PII_LABELS),
        after.rlike(_UNITS),
    ]
    return array(*(feature.cast("double") for feature in features))


def _find_matches(text: Column, recognizer: PatternRecognizer) -> Column:
    """Return one recognizer's valid matches.

    Offsets are cumulative lengths of the matches and the gaps between them. Context is taken from the gaps.
    """

    def build_candidates(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def to_candidate(end: Column, i: Column) -> Column:
            return struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        candidates = transform(
            prefix_scan(offset_deltas, lambda left, right: left + right), to_candidate
        )
        return F.filter(
            candidates, lambda candidate: recognizer.valid(candidate["value"])
        )

    values = regexp_extract_all(text, lit(recognizer.pattern), 0)
    parts = struct(
        values.alias("values"), split(text, recognizer.pattern).alias("gaps")
    )
    return when(text.rlike(recognizer.pattern), let(parts, build_candidates)).otherwise(
        array().cast(_CANDIDATES_TYPE)
    )
