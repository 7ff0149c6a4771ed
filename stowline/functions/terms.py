"""RDF terms in N-Triples syntax: ``<iri>``, ``_:label`` and ``"text"`` with an optional language tag or datatype."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    regexp_extract_all,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from stowline.functions.text import ascii_lower, regexp_extract_or_null, replace_all

# Single-character escape sequences in literals and the characters they decode to.
_ESCAPE_LETTERS = "tbnrf"
_ESCAPED_CHARACTERS = "\t\b\n\r\f"
_REQUIRED_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r"}

XSD = "http://www.w3.org/2001/XMLSchema#"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def is_literal(term: Column) -> Column:
    return term.startswith('"')


def resolve_iri(term: Column, base_iri: str) -> Column:
    """Prepend ``base_iri`` to an IRI that has no scheme. Other terms are returned unchanged."""
    is_relative = (
        term.startswith("<")
        & ~term.startswith("<http:")
        & ~term.rlike(r"\A<[A-Za-z][A-Za-z0-9+.-]*:")
    )
    resolved = concat(lit("<" + base_iri), substr(term, lit(2)))
    return when(is_relative, resolved).otherwise(term)


def term_kind(term: Column) -> Column:
    """Classify the term as ``uri``, ``bnode`` or ``literal``."""
    return (
        when(term.startswith("<"), "uri")
        .when(term.startswith("_:"), "bnode")
        .when(is_literal(term), "literal")
    )


def term_value(term: Column) -> Column:
    """Return the IRI without brackets, the blank node label, or the unescaped literal text."""
    text = literal_text(term)
    return (
        when(term.startswith("<"), substr(term, lit(2), length(term) - 2))
        .when(term.startswith("_:"), substr(term, lit(3)))
        .when(term.contains("\\"), _unescape(text))
        .otherwise(text)
    )


def language(term: Column) -> Column:
    """Return a literal's language tag in its original case, or null if it has none."""
    suffix = literal_suffix(term)
    return when(is_literal(term) & suffix.startswith("@"), substr(suffix, lit(2)))


def datatype(term: Column) -> Column:
    """Return a literal's datatype IRI without brackets, or null if it has none."""
    suffix = literal_suffix(term)
    iri = substr(suffix, lit(4), length(suffix) - 4)
    return when(is_literal(term) & suffix.startswith("^^"), iri)


def has_language(term: Column, language_tag: str) -> Column:
    """Check whether the literal is tagged with ``language_tag`` or one of its variants, ignoring case."""
    return concat(ascii_lower(language(term)), lit("-")).startswith(
        language_tag.lower() + "-"
    )


def parse_numeric_literal(term: Column, datatype_term: str) -> Column:
    """Parse a decimal literal of type ``datatype_term`` as a double. Return null for any other term."""
    pattern = rf'\A"(-?[0-9]+(?:\.[0-9]+)?)"\^\^{re.escape(datatype_term)}\z'
    return regexp_extract_or_null(term, pattern).cast("double")


def literal(text: Column, datatype_iri: str | None = None) -> Column:
    """Serialize text as an N-Triples literal with an optional datatype."""
    escaped = replace_all(text, _REQUIRED_ESCAPES)
    return concat(
        lit('"'), escaped, lit(f'"^^<{datatype_iri}>' if datatype_iri else '"')
    )


def literal_text(term: Column) -> Column:
    """Return the text between a literal's outer quotes, without unescaping it."""
    return substr(term, lit(2), length(term) - length(literal_suffix(term)) - 2)


def literal_suffix(term: Column) -> Column:
    """Return the suffix after the closing quote. Language tags and datatypes cannot contain quotes."""
    return substring_index(term, '"', -1)


def _decode_code_point(hex_digits: Column) -> Column:
    """Decode a hex code point, returning U+FFFD for surrogates and values outside the Unicode range."""
    code_point = conv(hex_digits, 16, 10).cast("bigint")
    utf32 = unhex(concat(lit("0000FEFF"), lpad(hex_digits, 8, "0")))
    is_scalar_value = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return when(is_scalar_value, decode(utf32, "UTF-32")).otherwise(
        REPLACEMENT_CHARACTER
    )


def _unescape(text: Column) -> Column:
    """Unescape text in a single left-to-right pass by tokenizing it into escape sequences and plain text."""

    def decode_token(token: Column) -> Column:
        escape_body = substr(token, lit(2))
        return (
            when(~token.startswith("\\"), token)
            .when(
                length(escape_body) == 1,
                translate(escape_body, _ESCAPE_LETTERS, _ESCAPED_CHARACTERS),
            )
            .otherwise(_decode_code_point(substr(escape_body, lit(2))))
        )

    tokens = regexp_extract_all(text, lit(r"[^\\]+|\\u.{4}|\\U.{8}|\\."), 0)
    return array_join(transform(tokens, decode_token), "")
