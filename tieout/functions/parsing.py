"""Parse CSV records, amounts and dates from text. Malformed input returns null and never fails the job."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    expr,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from tieout.functions.columns import ColumnOrName, as_column
from tieout.functions.money import finite_or_null

# Placeholders that source systems use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'

_AMOUNT_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_TIME_PATTERN = (
    r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)? *+\z"
)
_LOCAL_TIME_PATTERN = r"\A *+(.{10}(?:[ T][0-9:.]++)?)"


def count_fields(line: ColumnOrName) -> Column:
    """Count the fields in an RFC 4180 record. Returns null if its quoting is malformed."""
    line = as_column(line)

    def count_commas(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(",")))

    unquoted_comma_count = regexp_count(
        regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    return (
        when(~line.contains('"'), count_commas(line)).when(
            line.rlike(_RECORD_PATTERN), unquoted_comma_count
        )
        + 1
    )


def extract_raw_fields(line: ColumnOrName) -> Column:
    """Split a well-formed record into fields and strip enclosing quotes. See :func:`unescape` for escaped quotes."""
    line = as_column(line)
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ",", -1))


def unescape(field: ColumnOrName) -> Column:
    return replace(field, lit('""'), lit('"'))


def replace_null_tokens(
    text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    # This generates less code than ``isin``, keeping the generated code for a full record small enough to compile.
    text = as_column(text)
    return when(~array_contains(lit(list(tokens)), text), text)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign and exponent, ignoring leading and trailing spaces."""
    text = as_column(text)
    return when(text.rlike(_AMOUNT_PATTERN), finite_or_null(text.try_cast("double")))


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time. Any zone offset is discarded because the feeds share a time zone."""
    text = as_column(text)
    may_have_zone = octet_length(text) > len("yyyy-MM-dd HH:mm:ss")
    local_time_text = when(
        may_have_zone, regexp_extract(text, _LOCAL_TIME_PATTERN, 1)
    ).otherwise(text)
    return when(
        text.rlike(_ISO_TIME_PATTERN), local_time_text.try_cast("timestamp_ntz")
    )


def parse_formatted_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern such as ``dd.MM.yyyy``, requiring exact field widths.

    The only supported text field is ``MMM``, the abbreviated English month name.
    """
    text = trim(text)
    # Parse and convert in UTC so that a daylight-saving gap in the session time zone cannot shift the timestamp.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    local_time = expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(instant)
    return when(
        text.rlike(_datetime_pattern_to_regex(pattern)),
        when(local_time >= expr("TIMESTAMP_NTZ '0001-01-01'"), local_time),
    )


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that matches one character per pattern letter."""
    regex_parts = []
    for literal, letters, other in re.findall(
        r"'([^']*)'|(y+|M+|d+|H+|m+|s+|S+)|(.)", pattern
    ):
        if other.isalpha() or "MMMM" in letters:
            raise ValueError(
                f"only numeric date patterns and MMM are supported, got {pattern!r}"
            )
        char_class = "[A-Za-z]" if letters == "MMM" else "[0-9]"
        regex_parts.append(
            f"{char_class}{{{len(letters)}}}"
            if letters
            else re.escape(literal or other)
        )
    return r"\A" + "".join(regex_parts) + r"\z"
