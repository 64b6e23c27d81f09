"""Column expressions for parsing and writing the lake's CSV dialect.

Spark's CSV reader drops blank lines, strips byte order marks and pads short records, masking the
defects that an audit must detect. These expressions parse a file's text and preserve those defects.

Records end with CRLF, LF or CR, and a blank line is a record with zero fields. A field that starts
with a quote extends to its closing quote or to the end of the file; any other quote is a literal.
Text without quotes, by far the most common case, is split without regular expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
RECORD_END = "\r\n"

# Possessive quantifiers never backtrack, so matching stays linear regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r\n|\n|\r|\z)"

# Well-formed UTF-8 per RFC 3629, matched against bytes decoded as Latin-1.
_VALID_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7F]++|(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|\xED[\x80-\x9F]"
    r"|(?:[\xE1-\xEC\xEE\xEF]|\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF])"
    r"[\x80-\xBF])*+"
)


def valid_utf8_prefix_length(content: Column) -> Column:
    """Return the length in bytes of the longest valid UTF-8 prefix of ``content``."""
    return length(regexp_extract(decode(content, "ISO-8859-1"), _VALID_UTF8_PATTERN, 0))


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _strip_trailing_newline(text: Column, *newlines: str) -> Column:
    """Strip one trailing line terminator so that splitting yields no extra empty line."""
    suffix_len = coalesce(
        *[when(text.endswith(eol), len(eol)) for eol in newlines], lit(0)
    )
    return substring(text.cast("binary"), 1, octet_length(text) - suffix_len).cast(
        "string"
    )


def split_records(text: Column) -> Column:
    """Split non-empty text into records, including the header, without line terminators."""
    regex_records = regexp_extract_all(text, lit(_RECORD_PATTERN), 1)
    normalized = _replace(
        _replace(_strip_trailing_newline(text, "\r\n", "\n", "\r"), "\r\n", "\n"),
        "\r",
        "\n",
    )
    return when(text.contains('"'), regex_records).otherwise(split(normalized, "\n"))


def first_record(text: Column) -> Column:
    """Extract the header record from non-empty text."""
    return regexp_extract(text, _RECORD_PATTERN, 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. A blank record yields an empty array."""
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return (
        when(record == "", array())
        .when(record.contains('"'), regex_fields)
        .otherwise(split(record, ","))
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record."""
    comma_count = octet_length(record) - octet_length(_replace(record, ",", ""))
    return (
        when(record == "", 0)
        .when(record.contains('"'), size(split_fields(record)))
        .otherwise(comma_count + 1)
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    content = regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1)
    suffix = regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    unquoted = concat(_replace(content, '""', '"'), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def field_values(record: Column) -> Column:
    """Split a record into unquoted field values."""
    fields = split_fields(record)
    return when(record.contains('"'), transform(fields, unquote)).otherwise(fields)


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, even inside quoted fields."""
    return split(
        _replace(_strip_trailing_newline(text, "\r\n", "\n"), "\r\n", "\n"), "\n"
    )


def quote(text: Column) -> Column:
    """Encode ``text`` as a CSV field, quoting it only if it contains a comma, quote, CR or LF."""
    quote_char = lit('"')
    quoted = concat(quote_char, _replace(text, '"', '""'), quote_char)
    needs_quotes = reduce(or_, map(text.contains, ',"\r\n'))
    return when(needs_quotes, quoted).otherwise(text)


def join_fields(fields: Iterable[Column]) -> Column:
    """Join already-quoted fields into a record, writing nulls as empty strings."""
    empty = lit("")
    return concat_ws(",", *[coalesce(field, empty) for field in fields])


def canonical_record(record: Column) -> Column:
    """Normalize quoting so that records are equal if and only if their field values are equal."""
    requoted = array_join(transform(field_values(record), quote), ",")
    # A single empty field stays quoted to distinguish it from a blank line.
    return (
        when(~record.contains('"'), record)
        .when(requoted == "", '""')
        .otherwise(requoted)
    )
