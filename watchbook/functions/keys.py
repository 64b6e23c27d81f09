"""Expressions for pseudonymous client keys: eight uppercase letters followed by five digits."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    translate,
    when,
)

KEY_PATTERN = r"\A[A-Z]{8}[0-9]{5}\z"

_BASE_26_DIGITS = (string.digits + string.ascii_uppercase)[:26]


def is_well_formed(key: Column) -> Column:
    """Return whether ``key`` exactly matches the pseudonym format, with no trailing newline."""
    return (octet_length(key) == 13) & key.rlike(KEY_PATTERN)


def repaired_key(key: Column) -> Column:
    """Strip non-alphanumeric characters and uppercase the key; return null if still malformed."""
    cleaned = translate(
        regexp_replace(key, "[^A-Za-z0-9]", ""),
        string.ascii_lowercase,
        string.ascii_uppercase,
    )
    return when(is_well_formed(cleaned), cleaned)


def pseudonym(material: Column) -> Column:
    """Derive a deterministic, well-formed pseudonymous key from the SHA-256 of ``material``."""
    digest = sha2(material, 256)
    letters = conv(digest.substr(1, 15), 16, 10).cast("bigint") % 26**8
    digits = conv(digest.substr(16, 15), 16, 10).cast("bigint") % 10**5
    base_26 = lpad(conv(letters.cast("string"), 10, 26), 8, "0")
    return concat(
        translate(base_26, _BASE_26_DIGITS, string.ascii_uppercase),
        lpad(digits.cast("string"), 5, "0"),
    )
