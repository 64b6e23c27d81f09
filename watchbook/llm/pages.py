"""Column expressions that extract a web page's main text, declared language and URL components."""

from __future__ import annotations

import sys
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    str_to_map,
    substr,
    substring,
    transform,
    unhex,
    when,
)

# An unclosed element matches to the end of the input, which also keeps matching linear-time.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|$)|<(script|style|title|nav|footer)(?![\w-]).*?(?:</\1\s*>|$)"
)
_LINE_BREAK_PATTERN = (
    r"(?i)</?(?:p|div|br|li|tr|td|h[1-6]|article|section|blockquote)\b[^<>]*>"
)
_TAG_PATTERN = r"</?[A-Za-z!?][^<>]*>"

# Matches the part of an HTML entity after the ampersand: a decimal or hex code point, or a name.
_ENTITY_PATTERN = r"^(?:#([0-9]{1,8})|#[xX]([0-9A-Fa-f]{1,8})|([A-Za-z0-9]{2,8}));"
_MAX_ENTITY_LENGTH = 11
_NAMED_ENTITIES = ",".join(
    f"{name}:{code}" for name, code in {**name2codepoint, "apos": 39}.items()
)
_SURROGATE_RANGE = (0xD800, 0xDFFF)

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""
_META_LANG_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)"""
)

_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^]]*]|[^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"
# Handles common country-code second-level domains, such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:co|com|org|net|gov|edu|ac)\.[a-z]{2}|[a-z][^.]*))$"
)


def _extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _decode_entity(fragment: Column) -> Column:
    """Decode the HTML entity at the start of ``fragment``, the text after an ampersand.

    If there is no valid entity, return the fragment with its ampersand restored.
    """
    prefix = substring(fragment, 1, _MAX_ENTITY_LENGTH)
    entity, decimal, hex_code, name = (
        regexp_extract(prefix, _ENTITY_PATTERN, i) for i in range(4)
    )
    candidates = (
        str_to_map(lit(_NAMED_ENTITIES))[name],
        decimal,
        conv(hex_code, 16, 10),
    )
    code_point = coalesce(*(digits.try_cast("int") for digits in candidates))
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    is_valid = code_point.between(1, sys.maxunicode) & ~code_point.between(
        *_SURROGATE_RANGE
    )
    decoded = concat(character, substr(fragment, length(entity) + 1))
    return when(is_valid, decoded).otherwise(concat(lit("&"), fragment))


def extract_main_text(html: Column | str) -> Column:
    """Extract plain text from HTML, with each block element on its own line.

    Scripts, styles, titles, comments, navigation and footers are removed. Numeric and HTML 4 named
    entities are decoded in a single pass; unrecognized entities are left unchanged.
    """
    text = html
    for pattern, replacement in (
        (_BOILERPLATE_PATTERN, " "),
        (_LINE_BREAK_PATTERN, "\n"),
        (_TAG_PATTERN, ""),
    ):
        text = regexp_replace(text, pattern, replacement)
    fragments = transform(
        split(text, "&"), lambda x, i: when(i > 0, _decode_entity(x)).otherwise(x)
    )
    return replace(array_join(fragments, ""), lit("\N{NO-BREAK SPACE}"), lit(" "))


def extract_declared_language(html: Column | str) -> Column:
    """Extract the primary language from ``<html>``, falling back to a ``Content-Language`` tag."""
    return lower(
        coalesce(
            _extract_or_null(html, _HTML_LANG_PATTERN),
            _extract_or_null(html, _META_LANG_PATTERN),
        )
    )


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host without the ``www.`` prefix, or null if the URL has no host."""
    host = regexp_replace(
        regexp_extract(lower(url), _URL_PATTERN, 1), r"^www\.|\.$", ""
    )
    return nullif(host, lit(""))


def extract_section(url: Column | str) -> Column:
    """Extract the first directory of the URL path, or an empty string for a root-level page."""
    return regexp_extract(lower(url), _URL_PATTERN, 2)


def extract_domain(host: Column | str) -> Column:
    """Extract the registrable domain, falling back to the host itself if there is no match."""
    return coalesce(_extract_or_null(host, _DOMAIN_PATTERN), host)


def extract_tld(host: Column | str) -> Column:
    """Extract the top-level domain, or null for an IP address or a single-label hostname."""
    return _extract_or_null(host, r"\.([a-z][^.]*)$")
