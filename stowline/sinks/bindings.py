"""Serialize graph query solutions to the W3C SPARQL 1.1 result formats.

Each partition is written as a complete document, so results of any size can be written in
parallel and each part file can be parsed independently. Strings that are not RDF terms become
plain literals, and other columns, such as aggregates, become typed literals.
"""

import json
import sys
from collections.abc import Iterator
from functools import partial
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    when,
)

from stowline.functions import terms
from stowline.functions.text import replace_all
from stowline.sinks.files import write_lines
from stowline.sources.ntriples import is_term

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_XSD_TYPES = {
    "boolean": "boolean",
    "integer": "integer",
    "long": "integer",
    "decimal": "decimal",
    "double": "double",
}
_TSV_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_NOT_ALLOWED_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def write_json_results(
    solutions: DataFrame, path: str, compression: str = "none"
) -> None:
    """Write SPARQL JSON results with one binding object per solution, omitting unbound variables."""

    def build_binding(name: str) -> Column:
        term = col(name)
        fields = struct(
            terms.term_kind(term).alias("type"),
            terms.term_value(term).alias("value"),
            terms.language(term).alias("xml:lang"),
            terms.datatype(term).alias("datatype"),
        )
        return when(term.isNotNull(), fields).alias(name)

    row_expr = to_json(
        struct(*map(build_binding, solutions.columns)), {"ignoreNullFields": "true"}
    )
    header = f'{{"head": {{"vars": {json.dumps(solutions.columns)}}}, "results": {{"bindings": ['
    _write_documents(
        solutions, row_expr, path, compression, header, between=",", tail="]}}"
    )


def write_xml_results(
    solutions: DataFrame, path: str, compression: str = "none"
) -> None:
    """Write SPARQL XML results, replacing characters that are invalid in XML with U+FFFD."""

    def build_binding(name: str) -> Column:
        term = col(name)
        attribute = coalesce(
            concat(lit(' xml:lang="'), terms.language(term), lit('"')),
            concat(
                lit(' datatype="'),
                _escape_xml_text(terms.datatype(term), term),
                lit('"'),
            ),
            lit(""),
        )
        tag_name = terms.term_kind(term)
        opening_tags = concat(
            lit(f"<binding name={quoteattr(name)}><"), tag_name, attribute, lit(">")
        )
        return concat(
            opening_tags,
            _escape_xml_text(terms.term_value(term), term),
            lit("</"),
            tag_name,
            lit("></binding>"),
        )

    row_expr = concat_ws(
        "", lit("<result>"), *map(build_binding, solutions.columns), lit("</result>")
    )
    variables = "".join(
        f"<variable name={quoteattr(name)}/>" for name in solutions.columns
    )
    header = (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        f'<sparql xmlns="http://www.w3.org/2005/sparql-results#"><head>{variables}</head><results>'
    )
    _write_documents(
        solutions, row_expr, path, compression, header, tail="</results></sparql>"
    )


def write_csv_results(
    solutions: DataFrame, path: str, compression: str = "none"
) -> None:
    """Write SPARQL CSV results without language tags or datatypes. Blank nodes keep their ``_:`` prefix.

    Lines end in CRLF. Spark's CSV writer is not used because it would also convert line feeds within values.
    """

    def format_cell(name: str) -> Column:
        term = col(name)
        value = when(term.startswith("_:"), term).otherwise(terms.term_value(term))
        quoted = concat(lit('"'), replace_all(value, {'"': '""'}), lit('"'))
        return when(terms.is_literal(term) | term.contains(","), quoted).otherwise(
            coalesce(value, lit(""))
        )

    row_expr = concat(concat_ws(",", *map(format_cell, solutions.columns)), lit("\r"))
    _write_documents(
        solutions, row_expr, path, compression, ",".join(solutions.columns) + "\r"
    )


def write_tsv_results(
    solutions: DataFrame, path: str, compression: str = "none"
) -> None:
    """Write SPARQL TSV results as full RDF terms, escaping tabs and line breaks."""
    cells = (
        coalesce(replace_all(col(name), _TSV_ESCAPES), lit(""))
        for name in solutions.columns
    )
    header = "\t".join(f"?{name}" for name in solutions.columns)
    _write_documents(solutions, concat_ws("\t", *cells), path, compression, header)


RESULT_WRITERS = {
    "json": write_json_results,
    "csv": write_csv_results,
    "tsv": write_tsv_results,
    "xml": write_xml_results,
}


def _to_rdf_terms(solutions: DataFrame) -> DataFrame:
    for field in solutions.schema:
        value = col(field.name)
        type_name = field.dataType.typeName()
        term = terms.literal(
            value.cast("string"),
            terms.XSD + _XSD_TYPES[type_name] if type_name in _XSD_TYPES else None,
        )
        if type_name == "string":
            term = when(is_term(value), value).otherwise(term)
        solutions = solutions.withColumn(field.name, term)
    return solutions


def _escape_xml_text(text: Column, term: Column) -> Column:
    """XML-escape a term component. Most terms are IRIs that need no escaping, so a cheap check skips them."""
    escaped = regexp_replace(
        replace_all(text, _XML_ESCAPES),
        _NOT_ALLOWED_IN_XML,
        terms.REPLACEMENT_CHARACTER,
    )
    is_plain_iri = (
        term.startswith("<")
        & ~term.contains("&")
        & (length(term) == octet_length(term))
    )
    return when(is_plain_iri, text).otherwise(escaped)


def _write_documents(
    solutions: DataFrame,
    row_expr: Column,
    path: str,
    compression: str,
    head: str,
    between: str = "",
    tail: str | None = None,
) -> None:
    if solutions.isEmpty():
        empty_document = head if tail is None else f"{head}\n{tail}"
        lines = solutions.sparkSession.range(1, numPartitions=1).select(
            lit(empty_document).alias("line")
        )
    else:
        serialized_rows = _to_rdf_terms(solutions).select(row_expr.alias("line"))
        lines = serialized_rows.mapInArrow(
            partial(_wrap_partition, head, between, tail), "line string"
        )
    write_lines(lines, path, compression)


def _wrap_partition(
    head: str, between: str, tail: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Wrap a partition's lines in ``head`` and ``tail``, prefixing all but the first with the ``between`` separator."""
    yield pa.record_batch({"line": [head]})
    is_first = True
    for batch in filter(len, batches):
        lines = batch["line"]
        if is_first:
            yield pa.record_batch({"line": lines[:1]})
            lines, is_first = lines[1:], False
        yield pa.record_batch({"line": pc.binary_join_element_wise(between, lines, "")})
    if tail is not None:
        yield pa.record_batch({"line": [tail]})
