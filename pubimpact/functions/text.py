"""Column expressions for decoding bytes and normalizing titles, keywords, paths and URLs."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    substr,
    substring,
    substring_index,
    trim,
    url_decode,
    url_encode,
    when,
)

_LATIN_1 = "ISO-8859-1"

# Byte-level regexes that match one well-formed UTF-16 character.
_UTF_16_CHAR_PATTERNS = {
    "UTF-16LE": r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]",
    "UTF-16BE": r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].",
}


def detect_encoding(data: Column) -> Column:
    """Detect the encoding from the byte order mark, falling back to UTF-8 if valid or Latin-1."""

    def has_bom(bom: bytes) -> Column:
        return substring(data, 1, len(bom)) == lit(bom)

    return (
        when(has_bom(codecs.BOM_UTF8), "utf-8-bom")
        .when(has_bom(codecs.BOM_UTF16_LE), "utf-16-le")
        .when(has_bom(codecs.BOM_UTF16_BE), "utf-16-be")
        .when(is_valid_utf8(data.cast("string")), "utf-8")
        .otherwise("latin-1")
    )


def decode_text(data: Column, encoding: Column) -> Column:
    """Decode `data` using its detected encoding, replacing malformed sequences with U+FFFD."""
    utf_8_payload = substr(data, lit(len(codecs.BOM_UTF8) + 1))
    utf_16_payload = substr(data, lit(len(codecs.BOM_UTF16) + 1))
    return (
        when(encoding == "utf-8", data.cast("string"))
        .when(encoding == "utf-8-bom", make_valid_utf8(utf_8_payload.cast("string")))
        .when(encoding == "utf-16-le", _decode_utf_16(utf_16_payload, "UTF-16LE"))
        .when(encoding == "utf-16-be", _decode_utf_16(utf_16_payload, "UTF-16BE"))
        .otherwise(decode(data, _LATIN_1))
    )


def _decode_utf_16(data: Column, charset: str) -> Column:
    # `decode` fails the job on a file truncated mid-character, so replace malformed bytes first.
    replacement = "�".encode(charset).decode(_LATIN_1)
    malformed_pattern = rf"(?s)\G((?:{_UTF_16_CHAR_PATTERNS[charset]})*+)..?"
    sanitized = regexp_replace(
        decode(data, _LATIN_1), malformed_pattern, f"$1{replacement}"
    )
    return decode(encode(sanitized, _LATIN_1), charset)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def title_key(title: Column) -> Column:
    """Normalize a title to a lowercase alphanumeric join key, or null if the key is empty."""
    return empty_to_null(regexp_replace(lower(title), r"[^\p{L}\p{N}]+", ""))


def keyword_key(keyword: Column) -> Column:
    """Lowercase a keyword and collapse and trim its whitespace. Return null if it is blank."""
    return empty_to_null(trim(regexp_replace(lower(keyword), r"(?U)\s+", " ")))


def first_word(text: Column) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return regexp_substr(text, lit(r"(?U)\S+"))


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def is_macos_metadata_path(path: Column) -> Column:
    """Check whether a path points to macOS metadata (`.DS_Store` or `__MACOSX/`)."""
    return path.rlike(r"(?:\A|/)(?:\.DS_Store\z|__MACOSX/)")


def is_junk_file(path: Column, data: Column) -> Column:
    """Check whether a file is empty or is macOS metadata."""
    return (length(data) == 0) | is_macos_metadata_path(path)


def percent_encode(text: Column) -> Column:
    """Percent-encode the UTF-8 bytes of everything but ASCII letters, digits and `_.-~/`."""
    encoded = url_encode(text)
    for form_style, url_style in (
        ("+", "%20"),
        ("*", "%2A"),
        ("%7E", "~"),
        ("%2F", "/"),
    ):
        encoded = replace(encoded, lit(form_style), lit(url_style))
    return encoded


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded string, preserving literal `+` characters."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
