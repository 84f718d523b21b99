"""License detection by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences. Those containing a legal keyword are normalized and mapped to the
identifiers of known license sentences. Rules then match identifier sequences in priority order and
consume their matches, so the most specific license takes precedence: BSD-4-Clause is not also
reported as BSD-2-Clause.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from chicane.llm.corpus import document_id, text_or_empty

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
UNKNOWN = "Unknown"


class LicenseRule(NamedTuple):
    """A license and the sequence of sentence identifiers that matches it. `?` marks an optional identifier."""

    license: str
    category: str
    sentences: str


def _version_pattern(version: str) -> str:
    """Build a regex for the version text that follows a license name. A trailing `.0` is optional."""
    major, minor = version.split(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return rf"(?: license)?(?: as published by the free software foundation)?(?: either)? (?:version )?{digits}"


# Licenses that a single sentence can grant, as (SPDX identifier, category, normalized name pattern).
_NAMED_LICENSES = [
    *(
        (
            f"{family}-{version}{suffix}",
            category,
            family.lower() + _version_pattern(version) + suffix_pattern,
        )
        for family, category, versions in (
            ("AGPL", "copyleft", ("3.0",)),
            ("LGPL", "weak-copyleft", ("2.0", "2.1", "3.0")),
            ("GPL", "copyleft", ("2.0", "3.0")),
            ("GFDL", "copyleft", ("1.2", "1.3")),
        )
        for version in versions
        for suffix, suffix_pattern in (
            ("-or-later", "(?: of the license)? or (?:at your option )?(?:any )?later"),
            ("", ""),
        )
    ),
    ("GPL", "copyleft", "gpl"),
    ("Apache-2.0", "permissive", "apache(?: software)?" + _version_pattern("2.0")),
    ("MIT", "permissive", "mit license|mit$"),
    ("ISC", "permissive", "isc license"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("BSL-1.0", "permissive", "boost software" + _version_pattern("1.0")),
    ("MPL-2.0", "weak-copyleft", "(?:mozilla public|mpl)" + _version_pattern("2.0")),
    ("EPL-2.0", "weak-copyleft", "(?:eclipse public|epl)" + _version_pattern("2.0")),
    *(
        (
            f"CC-{terms}-{version}",
            category,
            f"cc {terms.lower().replace('-', ' ')}" + _version_pattern(version),
        )
        for terms, category in (
            ("BY", "permissive"),
            ("BY-SA", "copyleft"),
            ("BY-NC", "restricted"),
            ("BY-ND", "restricted"),
            ("BY-NC-SA", "restricted"),
            ("BY-NC-ND", "restricted"),
        )
        for version in ("3.0", "4.0")
    ),
    ("CC0-1.0", "public-domain", "cc0|cc zero"),
    ("Unlicense", "public-domain", "unlicense"),
]
_GRANT_PATTERN = "(?:under|subject to|governed by|covered by|license|or) (?:the terms of )?(?:the |an? )?"

# Regexes over normalized text, keyed by sentence identifier. If two match at the same position, the first is used.
SENTENCE_PATTERNS = {
    "Denial": "(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available)",
    **{
        f"Grant:{license}": f"{_GRANT_PATTERN}(?:{name})|spdx license identifier {license.lower().replace('-', ' ')}"
        for license, _, name in _NAMED_LICENSES
    },
    "Copyright": r"copyright (?:c )?\d{4}",
    "RightsReserved": "all rights reserved",
    "PublicDomain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "Unencumbered": "this is free and unencumbered software",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "IscPermission": "permission to use copy modify and (?:or )?distribute this software for any purpose with",
    "BsdPermission": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ApacheCopy": "you may obtain a copy of the license",
    "GnuHope": "distributed in the hope that it will be useful",
    "GnuCopy": "you should have received a copy of the",
    "SeeLicense": "see the (?:license for the specific language|[al]?gpl for more details)",
    "AsIs": "(?:provided|distributed) (?:[a-z]+ ){0,7}as is",
    "NoLiability": "in no event (?:shall|will) (?:[a-z]+ ){1,9}be liable",
}

RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdPermission BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdPermission BsdSource BsdBinary"),
    LicenseRule("MIT", "permissive", "MitPermission MitNotice AsIs?"),
    LicenseRule("MIT-0", "permissive", "MitPermission AsIs"),
    LicenseRule("ISC", "permissive", "IscPermission AsIs?"),
    LicenseRule("Unlicense", "public-domain", "Unencumbered PublicDomain"),
    *(
        LicenseRule(license, category, f"Grant:{license}")
        for license, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public-domain", "PublicDomain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "RightsReserved"),
]

# Regex replacements that normalize a lowercase sentence, applied in order: spelling, punctuation, then long names.
_REWRITES = [
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?:\b|(?<=gpl))v\.? ?(?=\d)", " version "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    ("(?:gnu )?(?:affero general public license|agpl)", "agpl"),
    ("(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "lgpl"),
    ("(?:gnu )?(?:general public license|gpl)", "gpl"),
    ("(?:gnu )?free documentation license", "gfdl"),
    ("creative commons", "cc"),
    ("cc attribution", "cc by"),
    ("non ?commercial", "nc"),
    ("no ?deriv(?:ative)?s", "nd"),
    ("share ?alike", "sa"),
]

# Prefilter: every known license sentence contains one of these keywords.
_LEGAL_KEYWORD_PATTERN = (
    "licen[sc]|copyright|©|rights\\s|public\\s+domain|permission|redistribut|advertising|warrant|liable"
    "|gpl|bsd|apache|commons|cc[- ]by|cc0|under\\s+(?:mit|mpl|epl)\\b"
)
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s|\n[\x20\t\r#*/;-]*+\n"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect the licenses stated in each document.

    Returns one row per input row: `doc_id`, `licenses`, `category`, `sentences` and `n_unknown_sentences`.
    `licenses` uses SPDX identifiers where available, in order of first mention, and `category` is
    the most restrictive of their categories, or null. `sentences` lists the matched identifiers as
    evidence, with `Unknown` for unrecognized legal sentences. Negated grants are ignored, as is
    "all rights reserved" directly before a license. Null and empty texts have no license.

    Each row is scanned independently and in full, so long texts, duplicates and null ids need no
    special handling. Other columns are ignored, and empty input produces empty output.
    """
    lowercased = documents.select(document_id(), lower(text_or_empty()).alias("text"))
    legal_sentences = F.filter(
        split("text", _SENTENCE_END),
        lambda sentence: sentence.rlike(_LEGAL_KEYWORD_PATTERN),
    )
    identifiers = flatten(
        transform(
            transform(legal_sentences, _normalize_sentence), _match_sentence_identifiers
        )
    )
    sentences = when(col("text").rlike(_LEGAL_KEYWORD_PATTERN), identifiers).otherwise(
        array().cast("array<string>")
    )
    sentence_matches = lowercased.select("doc_id", sentences.alias("sentences"))
    licenses = when(
        size("sentences") > 0, _apply_license_rules(col("sentences"))
    ).otherwise(col("sentences"))

    category_ranks = {rule.license: CATEGORIES.index(rule.category) for rule in RULES}
    rank_map = map_from_arrays(
        lit(list(category_ranks)), lit(list(category_ranks.values()))
    )
    max_rank = array_max(transform("licenses", lambda license: rank_map[license]))
    return sentence_matches.withColumn("licenses", licenses).select(
        "doc_id",
        "licenses",
        get(lit(list(CATEGORIES)), max_rank).alias("category"),
        "sentences",
        size(F.filter("sentences", lambda name: name == UNKNOWN))
        .cast("long")
        .alias("n_unknown_sentences"),
    )


def _normalize_sentence(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, rewrite: regexp_replace(text, *rewrite), _REWRITES, sentence
        )
    )


def _match_sentence_identifiers(sentence: Column) -> Column:
    """Return the identifiers matched in a sentence, in order. Headers often lack periods, so several can match."""
    combined_pattern = "|".join(
        f"({pattern})" for pattern in SENTENCE_PATTERNS.values()
    )
    matches = regexp_extract_all(
        sentence, lit(rf"(?<!\S)(?:{combined_pattern})(?!\S)"), 0
    )

    def get_identifier(text: Column) -> Column:
        return coalesce(
            *(
                when(text.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in SENTENCE_PATTERNS.items()
            )
        )

    return coalesce(nullif(transform(matches, get_identifier), array()), lit([UNKNOWN]))


def _apply_license_rules(identifiers: Column) -> Column:
    """Apply the rules to the identifiers serialized as `<A><B>`, replacing each match with `(license)`."""

    def apply_rule(serialized: Column, rule: LicenseRule) -> Column:
        patterns = (
            f"(?:<\\Q{name.rstrip('?')}\\E>){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        return regexp_replace(
            serialized, "(?:<RightsReserved>)?" + "".join(patterns), f"({rule.license})"
        )

    serialized = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    without_negated = regexp_replace(serialized, "<Denial><Grant:[^>]*>", "")
    return array_distinct(
        regexp_extract_all(
            reduce(apply_rule, RULES, without_negated), lit(r"\(([^)]*)\)")
        )
    )
