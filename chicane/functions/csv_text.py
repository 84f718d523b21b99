"""Parse CSV text in a column into records and fields.

`from_csv` requires one record per row and a single schema for all rows. Landed files are whole documents,
each with its own header, so they are split with regexes instead. All quantifiers are possessive,
which keeps matching linear in time and avoids stack overflows on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED = r'"(?:[^"]++|"")*+"'
_BARE_CARRIAGE_RETURN = r"\r(?!\n)"

# Only a quote at the start of a field opens a quoted value, so a stray quote can't consume later records.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|{_BARE_CARRIAGE_RETURN})++'
_FIELD = rf"(?:{_QUOTED})?+[^,]*+"


def _strip_bom(content: Column) -> Column:
    stripped = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return coalesce(stripped, lit(""))


def csv_records(content: Column) -> Column:
    """Split CSV text into records, header first, dropping empty lines and any leading byte-order mark."""
    return regexp_extract_all(_strip_bom(content), lit(_RECORD), 0)


def csv_first_record(content: Column) -> Column:
    """Return the first of `csv_records`, or null if there is none, without parsing the rest."""
    return regexp_substr(_strip_bom(content), lit(_RECORD))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )
