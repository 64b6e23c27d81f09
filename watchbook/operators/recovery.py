"""Best-effort parsing of files that deviate from the lake's CSV dialect.

Used for file repair and by the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    decode,
    expr,
    forall,
    get,
    is_valid_utf8,
    lit,
    lower,
    ltrim,
    nullif,
    transform,
    translate,
    trim,
    when,
)

from watchbook.functions import csv_text

# Well-formed UTF-16 with a byte order mark, matched against bytes read as Latin-1.
_UTF_16 = (
    r"(?s)\A(?:\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)
_CONTROL_CHARACTER = r"[\x00-\x08\x0E-\x1F]"
_COLUMN_NAME = r"\A\p{L}[\p{L}_ ]*[0-9]{0,2}\z"


def decoded_text(content: Column) -> Column:
    """Decode UTF-8, UTF-16 or Latin-1 and strip the BOM. Return null if empty or undecodable."""
    utf_8 = content.cast("string")
    latin_1 = decode(content, "ISO-8859-1")
    text = (
        when(is_valid_utf8(utf_8), ltrim(utf_8, lit(csv_text.BOM)))
        .when(latin_1.rlike(_UTF_16), decode(content, "UTF-16"))
        .when(~latin_1.rlike(_CONTROL_CHARACTER), latin_1)
    )
    return nullif(text, lit(""))


def recover_tables(files: DataFrame) -> DataFrame:
    """Add each file's column ``names`` and data ``records``, parsed on a best-effort basis.

    Detects the encoding and semicolon delimiters, trims and lowercases column names, and drops
    blank lines. ``names`` is null if the first record is data rather than a header, and
    ``records`` is null if the file has no decodable text.
    """
    text = col("text")
    rows = col("rows")
    uses_semicolons = col("semicolons")

    def swap_delimiters(value: Column) -> Column:
        return when(uses_semicolons, translate(value, ";,", ",;")).otherwise(value)

    def parse_fields(record: Column) -> Column:
        fields = csv_text.field_values(record)
        return when(uses_semicolons, transform(fields, swap_delimiters)).otherwise(
            fields
        )

    records = array_remove(csv_text.split_records(col("with_commas")), "")
    column_names = transform(get(rows, 0), lambda name: lower(trim(name)))
    is_header = forall(
        column_names, lambda name: name.rlike(_COLUMN_NAME) | (name == "")
    )
    return (
        files.withColumn("text", decoded_text(col("content")))
        .withColumn("semicolons", text.rlike(r"\A[\r\n]*+[^,;\r\n]*+;[^,\r\n]*+(?!,)"))
        .withColumn("with_commas", swap_delimiters(text))
        .withColumn("rows", transform(records, parse_fields))
        .withColumn("names", when(is_header, column_names))
        .withColumn(
            "records", expr("if(names IS NULL, rows, slice(rows, 2, size(rows)))")
        )
        .drop("text", "semicolons", "with_commas", "rows")
    )
