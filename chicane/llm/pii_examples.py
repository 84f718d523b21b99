"""Synthetic labelled sentences for training the default PII model.

They substitute for annotated text, which is rarely available. Spark fills the templates from hashes
of the row id, so the examples are deterministic across sessions and refer to no real person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    col,
    concat,
    length,
    lit,
    lpad,
    nvl,
    pmod,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from chicane.llm.pii_candidates import passes_luhn, passes_mod_97

_PHONES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## ########",
    "0# ## ## ## ##",
    "0#### ######",
]
_BARE_NUMBERS = ["### ### ###", "##########", "### ### ####", "###-####", "#########"]
_CARDS = [
    "4###.####.####.##@@",
    "5### #### #### ##@@",
    "4#############@@",
    "5###-####-####-##@@",
]
_DATES = ["1#/0#/19##", "2#.0#.19##", "19##-0#-1#", "200#-0#-2#", "#/1#/19##"]
_STREETS = [
    "## Maple Street",
    "### Old Mill Road",
    "#### North Lake Avenue",
    "# Harbour Lane",
]
_PEOPLE = [
    "Kim Velmar",
    "Sam Orrin Tallowby",
    "Jörg Quellhorst",
    "Élise Brun-Marvaux",
    "Inés Torvalde Ruiz",
]
_PROPER_NOUNS = [
    "New Harbour",
    "The Old Observatory",
    "Northern Water Board",
    "Saint-Marvaux",
    "Last Tuesday",
]
_NEUTRAL_PREFIXES = [
    "",
    "and then",
    "it was",
    "see",
    "und die",
    "de la",
    "this is",
    "with",
]
_NON_PII_PREFIXES = [
    "order",
    "Invoice no.",
    "serial number",
    "ISBN",
    "build",
    "ticket #",
    "part",
    "tracking code",
    "Ref:",
]
_SUFFIXES = [".", " and so on", ", please", " today", "\n"]

# Each entry is (PII type, prefixes, value templates, suffixes). A type of None marks a hard negative.
# In a value template, # is any digit and @@ is a pair of check digits that make the checksum valid.
_EXAMPLE_TEMPLATES = [
    (
        "phone",
        ["Call me on", "Tel.:", "phone", "mobile:", "Téléphone", "Fax"],
        _PHONES + _BARE_NUMBERS,
        _SUFFIXES,
    ),
    ("phone", _NEUTRAL_PREFIXES, _PHONES, _SUFFIXES),
    (
        "card",
        ["card number", "Visa", "Kreditkarte:", "pay with", *_NEUTRAL_PREFIXES],
        _CARDS,
        _SUFFIXES,
    ),
    (
        "national_id",
        ["SSN:", "social security number", "passport", "tax ID"],
        ["###-##-####", "#########"],
        _SUFFIXES,
    ),
    ("national_id", _NEUTRAL_PREFIXES, ["###-##-####"], _SUFFIXES),
    (
        "iban",
        ["IBAN", "account", "Konto:", *_NEUTRAL_PREFIXES],
        [
            "DE@@ #### #### #### #### ##",
            "GB@@ABCD##############",
            "ES@@ #### #### #### #### ####",
        ],
        _SUFFIXES,
    ),
    (
        "birth_date",
        ["born on", "Date of birth:", "DOB", "geboren am", "née le", "nacido el"],
        _DATES,
        _SUFFIXES,
    ),
    (
        "address",
        ["lives at", "Address:", "deliver to", "my home is"],
        _STREETS,
        _SUFFIXES,
    ),
    (
        "email",
        ["mail", "Contact:", *_NEUTRAL_PREFIXES],
        [
            "kim## [at] example [dot] org",
            "a.b(at)example.com",
            "sam at example dot net",
        ],
        _SUFFIXES,
    ),
    (
        "email",
        ["e-mail", "write to", "Kontakt:"],
        ["kim# @ example.org", "sam.lee at example.com"],
        _SUFFIXES,
    ),
    (
        "ip",
        ["IP", "client", "logged in from", *_NEUTRAL_PREFIXES],
        ["2001:db8:##a#:#:#:8a2e:###:####", "fe80::#c#f:##e:####", "2001:db8::##:####"],
        _SUFFIXES,
    ),
    (
        "name",
        [
            "Mrs.",
            "Dr",
            "Dear",
            "my name is",
            "Name:",
            "signed by",
            "Herr",
            "je m'appelle",
        ],
        _PEOPLE,
        _SUFFIXES,
    ),
    (
        None,
        [*_NEUTRAL_PREFIXES, "a dear old town,", "the name of", "a ticket to"],
        _PROPER_NOUNS,
        _SUFFIXES,
    ),
    (
        None,
        _NON_PII_PREFIXES,
        [
            *_BARE_NUMBERS,
            "###-###-####",
            "###-##-####",
            "0#########",
            "####-####-####-####",
        ],
        _SUFFIXES,
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        [
            *_BARE_NUMBERS,
            "19##-20##",
            "##.##",
            "###.###.###",
            "## ###",
            "0#.##",
            "#######",
        ],
        _SUFFIXES,
    ),
    (
        None,
        [*_NEUTRAL_PREFIXES, "called", "phones sold:"],
        _BARE_NUMBERS,
        [" km", " people", " USD", " units", " times"],
    ),
    (None, ["call", "phone", "Tel"], ["##.##", "##-##", "## ###", "0#/##"], _SUFFIXES),
    (
        None,
        _NEUTRAL_PREFIXES,
        [
            "#### #### #### ####",
            "################",
            "AB## #### #### ####",
            "XK##ZZ##########",
        ],
        _SUFFIXES,
    ),
    (
        None,
        ["released on", "updated", "due", "am", *_NEUTRAL_PREFIXES],
        [*_DATES, "0#.0#.20##", "0#/1#/20##"],
        _SUFFIXES,
    ),
    (None, ["the museum at", "a review of", *_NEUTRAL_PREFIXES], _STREETS, _SUFFIXES),
    (
        None,
        _NEUTRAL_PREFIXES,
        [
            "look at example.com",
            "available at docs.example.org",
            "## @ #.##",
            "sold at #.##",
        ],
        _SUFFIXES,
    ),
    (
        None,
        ["at", "logged at", "connected", *_NEUTRAL_PREFIXES],
        ["1#:3#:4#", "0#:0#:1#:###", "a::b", "#:#:#"],
        _SUFFIXES,
    ),
]


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate rows of `text` and ground-truth `spans` in the format expected by `fit_pii_model`."""

    def choose_by_hash(options: Column, salt: str) -> Column:
        return options[pmod(F.hash(lit(salt), "id"), size(options))]

    def fill_digit(character: Column, position: Column) -> Column:
        return when(
            character == "#", pmod(F.hash("id", position), lit(10)).cast("string")
        ).otherwise(character)

    kinds, *parts = zip(*_EXAMPLE_TEMPLATES)
    options = (
        split(choose_by_hash(lit(["|".join(texts) for texts in part]), "family"), r"\|")
        for part in parts
    )
    prefix, template, suffix = (
        choose_by_hash(texts, str(i)) for i, texts in enumerate(options)
    )
    sampled = spark.range(num_rows, numPartitions=4).select(
        choose_by_hash(lit(list(kinds)), "family").alias("kind"),
        concat(prefix, lit(" ")).alias("before"),
        array_join(transform(split(template, ""), fill_digit), "").alias("value"),
        suffix.alias("after"),
    )

    def passes_checksum(value: Column) -> Column:
        return when(value.rlike("^[A-Z]"), passes_mod_97(value)).otherwise(
            passes_luhn(value)
        )

    value = col("value")
    check_digits = transform(
        sequence(lit(0), lit(99)), lambda n: lpad(n.cast("string"), 2, "0")
    )
    candidates = transform(
        check_digits, lambda digits: replace(value, lit("@@"), digits)
    )
    first_valid = aggregate(
        candidates,
        lit(None).cast("string"),
        lambda acc, v: nvl(acc, when(passes_checksum(v), v)),
    )
    with_check_digits = sampled.withColumn(
        "value", when(value.contains("@@"), first_valid).otherwise(value)
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length(value)).alias("end"))
    # Drop negatives that pass a checksum by chance: they are indistinguishable from positives and add no signal.
    examples = with_check_digits.where(
        col("kind").isNotNull() | (length(value) < 16) | ~passes_checksum(value)
    )
    spans = array_compact(array(when(col("kind").isNotNull(), span)))
    return examples.select(
        concat("before", value, "after").alias("text"), spans.alias("spans")
    )
