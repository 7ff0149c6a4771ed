"""File type detection by extension. Matching is case-insensitive and anchored to the end of the path."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from stowline.functions.text import (
    alternation_pattern,
    ascii_lower,
    regexp_extract_or_null,
    map_lookup,
)

COMPRESSIONS = ("gz", "bz2", "xz")

# File types whose extension may be followed by one of COMPRESSIONS.
COMPRESSIBLE_TYPES = {
    "nt": "N-Triples",
    "ttl": "Turtle",
    "rdf": "RDF/XML",
    "owl": "RDF/XML",
    "nq": "N-Quads",
    "trig": "TriG",
    "jsonld": "JSON-LD",
    "csv": "CSV",
    "tsv": "TSV",
    "json": "JSON",
    "xml": "XML",
    "txt": "Text",
}
# File types whose extension must be at the end of the path.
FINAL_TYPES = {
    "hdt": "HDT",
    "parquet": "Parquet",
    "zip": "ZIP",
    "tar": "TAR",
    "tar.gz": "TAR.GZ",
    "tar.bz2": "TAR.BZ2",
    "tar.xz": "TAR.XZ",
    "7z": "7Z",
    "db": "SQLite",
    "sqlite": "SQLite",
    "sqlite3": "SQLite",
    "bin": "Binary",
    "dat": "Data",
}

# Bulk loader format names, keyed by the extensions that unambiguously indicate RDF.
LOADER_FORMATS = {
    "nt": "ntriples",
    "nq": "nquads",
    "ttl": "turtle",
    "rdf": "rdfxml",
    "owl": "rdfxml",
}
UNSUPPORTED = "unsupported"


def ending(
    path: Column, extensions: Iterable[str], compressions: Iterable[str] = ()
) -> Column:
    """Return the matching extension, allowing a trailing suffix from ``compressions``; null if none matches."""
    compression_pattern = (
        rf"(?:\.{alternation_pattern(compressions)})?" if compressions else ""
    )
    return ascii_lower(
        regexp_extract_or_null(
            path, rf"(?i)\.({alternation_pattern(extensions)}){compression_pattern}\z"
        )
    )


def compression(path: Column) -> Column:
    """Return ``gz``, ``bz2`` or ``xz``, or null for an uncompressed file."""
    return ending(path, COMPRESSIONS)


def file_type(path: Column) -> Column:
    """Return the file type's display name, or ``Other`` if it is unknown."""
    return coalesce(
        map_lookup(ending(path, COMPRESSIBLE_TYPES, COMPRESSIONS), COMPRESSIBLE_TYPES),
        map_lookup(ending(path, FINAL_TYPES), FINAL_TYPES),
        lit("Other"),
    )


def known_rdf_format(path: Column) -> Column:
    """Return the loader format for a file with an unambiguous RDF extension, otherwise null."""
    return map_lookup(ending(path, LOADER_FORMATS, COMPRESSIONS), LOADER_FORMATS)


def is_rdf(path: Column) -> Column:
    """Return whether the file has an unambiguous RDF extension."""
    return known_rdf_format(path).isNotNull()


def is_line_based_rdf(path: Column) -> Column:
    """Return whether the file is N-Triples or N-Quads, optionally compressed."""
    return ending(path, ("nt", "nq"), COMPRESSIONS).isNotNull()


def loader_format(path: Column) -> Column:
    """Return the loader format for a file that was explicitly requested for loading.

    Requested files are assumed to be RDF, so ``.xml`` maps to RDF/XML and unknown extensions default
    to N-Triples. Only HDT, which the loader can't read, is ``unsupported``.
    """
    formats = {**LOADER_FORMATS, "xml": "rdfxml", "hdt": UNSUPPORTED}
    detected_format = map_lookup(ending(path, formats, (*COMPRESSIONS, "zip")), formats)
    return coalesce(detected_format, lit("ntriples"))
