"""Jobs that parse, encode, merge, index, export, query and sort RDF."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, octet_length, when

from stowline.jobs.results import JobResult, finished
from stowline.operators import dictionary
from stowline.operators.keyed import union_all
from stowline.operators.patterns import Graph, StatementTable
from stowline.sinks.bindings import RESULT_WRITERS
from stowline.sinks.files import choose_writers, write_formats, write_lines
from stowline.sources import ntriples
from stowline.sources.inventory import Inventory
from stowline.sources.text_files import read_lines
from stowline.storage.locations import Location, complete_pending_replace
from stowline.storage.saved_tables import SavedTables
from stowline.storage.statement_tables import (
    BAD_LINES,
    STATEMENTS,
    add_lines,
    read_bad_lines,
    read_statements,
)
from stowline.storage.triple_store import TripleStore
from stowline.storage.workspace import materialize, materialize_measuring, scratch_scope

GraphQuery = Callable[[Graph], DataFrame] | str

DEFAULT_QUERY = "SELECT * FROM {triples} ORDER BY subj, pred, obj LIMIT 10"
EXPORT_COMPRESSIONS = ("gzip", "bzip2", "none")

_SORTED_PIECE_BYTES = 256 << 20
# Part file numbers are padded to five digits, so file names only sort correctly up to this limit.
_MOST_SORTED_PIECES = 100_000


def scan_statements(lines: DataFrame, output: str, *, base_iri: str) -> JobResult:
    """Deduplicate numbered lines and parse them into the saved tables ``statements`` and ``bad_lines``.

    Returns the rows of both tables, distinguished by ``is_valid``.
    """
    tables = SavedTables(lines.sparkSession, output)
    tables.clear(STATEMENTS, BAD_LINES)
    add_lines(
        tables, lines.select("file_id", "line_no", "line_text").distinct(), base_iri
    )
    tables.commit(base_iri=base_iri)
    valid = read_statements(tables).select(
        "file_id", "line_no", lit(True).alias("is_valid"), *ntriples.QUAD
    )
    invalid = read_bad_lines(tables).select(
        "file_id", "line_no", lit(False).alias("is_valid")
    )
    return finished(
        "statement scan",
        valid.unionByName(invalid, allowMissingColumns=True),
        bad_lines=invalid.count(),
    )


@scratch_scope()
def build_store(
    spark: SparkSession, source: str, output: str, *, base_iri: str
) -> TripleStore:
    """Dictionary-encode the N-Triples or N-Quads text files at ``source`` into a single store.

    Malformed lines are saved with the store as ``bad_lines``. Raises an error if the input has no
    statements or contains a file that Spark would not read.
    """
    bad_line_source = when(~col("is_valid"), col("source_file")).alias("source_file")
    parsed = ntriples.parse_lines(read_lines(spark, source), base_iri)
    parsed = materialize(
        parsed.select(
            "is_valid",
            lit(0).alias("part"),
            *ntriples.TRIPLE,
            bad_line_source,
            "line_text",
        )
    )
    tables = SavedTables(spark, output)
    tables.replace(BAD_LINES, ntriples.bad_lines(parsed))
    return _write_encoded_store(ntriples.valid_statements(parsed), tables, base_iri)


@scratch_scope()
def encode_store(
    statements: DataFrame, output: str, *, base_iri: str, part_by: str | None = None
) -> TripleStore:
    """Encode parsed statements into a store, optionally with one part per value of the integer column ``part_by``."""
    part = col(part_by).cast("int") if part_by else lit(0)
    triples = materialize(statements.select(part.alias("part"), *ntriples.TRIPLE))
    return _write_encoded_store(
        triples, SavedTables(statements.sparkSession, output), base_iri
    )


@scratch_scope()
def merge_stores(
    spark: SparkSession, sources: Sequence[str], output: str
) -> TripleStore:
    """Merge all parts of the stores at ``sources`` into one, in a single pass regardless of their number.

    The merged triples also have ``store_count``, the number of input parts that contained them.
    """
    if not sources:
        raise ValueError("there are no stores to merge")
    stores = [TripleStore.open(spark, path) for path in sources]

    def union_with_store_no(dfs: list[DataFrame]) -> DataFrame:
        return union_all(
            df.withColumn("store_no", lit(store_no)) for store_no, df in enumerate(dfs)
        )

    old_terms = union_with_store_no([store.dictionary for store in stores])
    old_triples = union_with_store_no([store.triples for store in stores])

    def merge_triples(new_terms: DataFrame) -> DataFrame:
        reencoded = dictionary.reencode_triples(
            old_triples, old_terms, new_terms, ["store_no", "part"]
        )
        partitioned = dictionary.partition_by_id_range(reencoded, new_terms)
        return partitioned.groupBy(
            lit(0).alias("part"), *dictionary.ID_COLUMNS.values()
        ).agg(count("*").alias("store_count"))

    merged_terms = dictionary.merge_dictionaries(old_terms)
    return TripleStore.write(
        SavedTables(spark, output), merged_terms, merge_triples, stores[0].base_iri
    )


@scratch_scope()
def index_store(spark: SparkSession, path: str) -> JobResult:
    """Index the store at ``path`` by predicate and by object, unless its index is already up to date.

    Returns the triples with their ``pred_rank`` and ``obj_rank``.
    """
    tables = SavedTables(spark, path)
    store = TripleStore.open(spark, path)
    if not store.index:
        store.write_index(tables)
    by_predicate, by_object = TripleStore.open(spark, path).index.values()
    return finished(
        "store indexing",
        by_predicate.join(by_object, store.triples.columns),
        reused=bool(store.index),
    )


def export_store(
    spark: SparkSession, path: str, output: str, *, compression: str = "gzip"
) -> JobResult:
    """Export the distinct triples of the store at ``path`` as N-Triples and return the written lines."""
    _check_compression(compression)
    triples = TripleStore.open(spark, path).match()
    write_lines(
        triples.select(concat_ws(" ", *ntriples.TRIPLE, lit("."))), output, compression
    )
    return finished(
        "store export", spark.read.text(str(output), lineSep="\n").toDF("line_text")
    )


def open_graph(spark: SparkSession, path: str) -> Graph:
    """Open a graph backed by an encoded store or by the statements saved by a scan or ingest job."""
    tables = SavedTables(spark, path)
    return (
        StatementTable(read_statements(tables))
        if STATEMENTS in tables
        else TripleStore.open(spark, path)
    )


def run_query(
    spark: SparkSession,
    store: Graph | str,
    output: str,
    *,
    query: GraphQuery = DEFAULT_QUERY,
    formats: str | Sequence[str] = "json",
    compression: str = "none",
) -> JobResult:
    """Run a query and write its solutions to ``<output>/<format>``: json, csv, tsv or xml.

    ``store`` is a graph or its path. ``query`` is a function built from
    :mod:`stowline.operators.patterns`, or Spark SQL in which ``{triples}`` is the graph. The formats repeat
    their markup in every solution, so compress large results with one of the ``EXPORT_COMPRESSIONS``.
    """
    _check_compression(compression)
    selected_writers = choose_writers(RESULT_WRITERS, formats)
    writers = {
        name: partial(write, compression=compression)
        for name, write in selected_writers.items()
    }
    graph = open_graph(spark, store) if isinstance(store, str) else store
    solutions = _run_sql_query(graph, query) if isinstance(query, str) else query(graph)
    solutions, counts = materialize_measuring(solutions, solutions=count("*"))
    write_formats(solutions, output, writers)
    return finished("graph query", solutions, **counts)


def sort_text(spark: SparkSession, path: str) -> None:
    """Replace a text file or directory with part files whose lines are globally sorted in file name order.

    Lines are sorted bytewise and duplicates are preserved. The input is replaced only once the output
    is complete, and is kept as ``<path>.replaced-<id>``. An interrupted run can be retried from any
    point. If a file would not be read, or is added, removed or appended to during the run, the job
    fails with that file's name before replacing anything.
    """
    complete_pending_replace(spark, path)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"no text at {path}")
    inventory = Inventory.take(spark, path)
    # The tie-break acts as a salt, so a heavily duplicated line can span several partitions.
    lines = read_lines(spark, path).select(
        "line_text", F.hash("source_file", "split_start").alias("tie_break")
    )
    # Measure the uncompressed size, since compressed files are many times smaller than the text that tasks must sort.
    total_bytes = lines.agg(F.sum(octet_length("line_text") + 1)).first()[0] or 0
    num_partitions = min(
        max(total_bytes // _SORTED_PIECE_BYTES, spark.sparkContext.defaultParallelism),
        _MOST_SORTED_PIECES,
    )
    sorted_lines = (
        lines.repartitionByRange(num_partitions, *lines.columns)
        .drop("tie_break")
        .sortWithinPartitions("line_text")
    )
    write_lines(sorted_lines, path, last_check=inventory.require_unchanged)


def _check_compression(compression: str) -> None:
    if compression not in EXPORT_COMPRESSIONS:
        raise ValueError(f"compression must be one of {', '.join(EXPORT_COMPRESSIONS)}")


def _run_sql_query(graph: Graph, sql: str) -> DataFrame:
    """Run SQL on the graph, materializing it if referenced more than once to avoid repeated decoding."""
    triples = (
        materialize(graph.match()) if sql.count("{triples}") > 1 else graph.match()
    )
    return triples.sparkSession.sql(sql, triples=triples)


def _write_encoded_store(
    triples: DataFrame, tables: SavedTables, base_iri: str
) -> TripleStore:
    triples = triples.select("part", *ntriples.TRIPLE)
    if triples.isEmpty():
        raise ValueError("the input holds no statement")

    def encode_and_deduplicate(terms: DataFrame) -> DataFrame:
        return dictionary.partition_by_id_range(
            dictionary.encode(triples, terms), terms, "part"
        ).distinct()

    return TripleStore.write(
        tables, dictionary.build_dictionary(triples), encode_and_deduplicate, base_iri
    )
