"""Validate N-Triples and N-Quads lines and parse them into terms with a single regular expression."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, regexp_replace, size, split, when

from stowline.functions.terms import resolve_iri
from stowline.functions.text import evaluate_once

TRIPLE = ("subj", "pred", "obj")
QUAD = (*TRIPLE, "graph_term")

# Java matches a character class of individual ASCII characters with one table lookup, but ranges and
# negation need a chain of calls. Match as much of an IRI as possible with the faster class first.
_ASCII_IRI = "".join(
    rf"\x{code:x}" for code in range(0x21, 0x7F) if chr(code) not in '<>"'
)
_IRI = rf'<(?>[{_ASCII_IRI}]*)[^<>"\x00-\x20]*>'
_BLANK_NODE = r"_:[A-Za-z0-9_-]+"
_ESCAPE = r"""\\[tbnrf"'\\]|\\u\p{XDigit}{4}|\\U\p{XDigit}{8}"""
# Possessive quantifiers prevent a regex stack overflow on long literals.
_LITERAL = rf'"(?:[^"\\]+|{_ESCAPE})*+"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*+|\^\^{_IRI})?'
_RESOURCE = f"{_IRI}|{_BLANK_NODE}"
_TERM = f"{_RESOURCE}|{_LITERAL}"
_WHITESPACE = r"[ \t\r]*"
_STATEMENT = (
    rf"{_WHITESPACE}({_RESOURCE}){_WHITESPACE}({_IRI}){_WHITESPACE}({_TERM}){_WHITESPACE}"
    rf"(?:({_RESOURCE}){_WHITESPACE})?\.{_WHITESPACE}(?:#.*)?"
)
_IGNORED_LINE = rf"\A{_WHITESPACE}(?:#|\z)"


def parse_lines(lines: DataFrame, base_iri: str) -> DataFrame:
    """Parse ``line_text`` and add the columns is_valid, subj, pred, obj and graph_term.

    ``is_valid`` is true for a statement, false for a malformed line and null for a blank or comment
    line. Terms are preserved verbatim, except that relative IRIs are resolved against ``base_iri``.
    ``line_text`` is retained only for malformed lines, so they can be quarantined.
    """
    line = col("line_text")
    # Extract all terms in one match. Only the object can contain a space, so it goes last. Any other
    # line matches the second alternative, which emits its first character as a leading marker.
    rewritten = regexp_replace(
        line, rf"(?s)\A(?:{_STATEMENT}|(.).*)\z", "$5 $1 $2 $4 $3"
    )
    tokens = col("pieces")
    is_statement = (size(tokens) == 5) & (tokens[0] == "") & (tokens[1] != "")

    def extract_term(position: int) -> Column:
        token = tokens[position]
        return when(is_statement & (token != ""), resolve_iri(token, base_iri))

    is_valid = when(is_statement, True).when(~line.rlike(_IGNORED_LINE), False)
    parsed_columns = {
        "is_valid": is_valid,
        "subj": extract_term(1),
        "pred": extract_term(2),
        "obj": extract_term(4),
        "graph_term": extract_term(3),
        "line_text": when(~is_valid, line),
    }
    tokenized = lines.withColumn(
        "pieces", evaluate_once(when(is_valid_utf8(line), split(rewritten, " ", 5)))
    )
    return tokenized.withColumns(parsed_columns).drop("pieces")


def is_term(text: Column) -> Column:
    """Check whether ``text`` is exactly one IRI, blank node or literal."""
    return text.rlike(rf"\A(?:{_TERM})\z")


def valid_statements(parsed_lines: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_lines` to valid statements."""
    return parsed_lines.filter("is_valid").drop("is_valid", "line_text")


def bad_lines(parsed_lines: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_lines` to malformed lines, excluding comments and blank lines."""
    return parsed_lines.filter(~col("is_valid")).drop("is_valid", *QUAD)


def statements(
    lines: DataFrame, base_iri: str, predicates: Sequence[str] = ()
) -> DataFrame:
    """Parse lines into statements without deduplicating, optionally filtering by ``predicates``.

    A substring filter drops lines that contain none of the predicates at scan time, before parsing.
    """
    if not predicates:
        return valid_statements(parse_lines(lines, base_iri))
    relative_predicates = (
        predicate.replace("<" + base_iri, "<", 1) for predicate in predicates
    )
    conditions = [
        col("line_text").contains(text)
        for text in sorted({*predicates, *relative_predicates})
    ]
    candidate_lines = lines.filter(reduce(operator.or_, conditions))
    return statements(candidate_lines, base_iri).filter(col("pred").isin(*predicates))
