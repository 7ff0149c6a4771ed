"""Job for loading datasets' RDF files from a content store into a saved table of named graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    sha1,
    when,
)

from stowline.functions.content import content_key
from stowline.functions.file_types import compression, is_line_based_rdf
from stowline.jobs.results import JobResult, finished
from stowline.operators.keyed import (
    fan_out_join,
    group_by_hashed,
    last_per_key,
    skew_join,
    repartition_for_parallelism,
)
from stowline.sources import ntriples
from stowline.sources.blobs import decode_objects, text_lines
from stowline.storage.parallel import run_concurrently
from stowline.storage.saved_tables import KeyedTable, SavedTables
from stowline.storage.workspace import materialize, materialize_measuring, scratch_scope

_FILE_KEY = ["dataset", "file_path", "file_hash"]
_STATEMENT_KEY = ["dataset", "graph_term", *ntriples.TRIPLE]
_STATEMENT_SCHEMA = ", ".join(
    f"{name} string" for name in (*_STATEMENT_KEY, "file_path", "file_hash")
)

FILE_LOADS = KeyedTable(
    "file_loads",
    "dataset string, file_path string, file_hash string, status string, reason string, records bigint,"
    " bad_lines bigint, version int",
    merge=lambda loads: last_per_key(loads, _FILE_KEY, ["version"]),
)


@scratch_scope()
def load_graphs(
    files: DataFrame,
    blobs: DataFrame,
    path: str,
    *,
    base_iri: str,
    graph_prefix: str,
    fail_on_error: bool = True,
) -> JobResult:
    """Load N-Triples and N-Quads ``files`` (dataset, file_path, file_hash) and return their deduplicated statements.

    Statements without a graph default to ``<graph_prefix><dataset>``. A file that is missing, can't be
    decoded or (with ``fail_on_error``) has a malformed line is skipped entirely and listed in ``failed_files``.
    ``file_loads`` records each file's status. Loading is incremental: later runs skip completed files.
    """
    tables = SavedTables(files.sparkSession, path)
    rdf_files = tables.replace(
        "files",
        files.filter(is_line_based_rdf(col("file_path"))).select(_FILE_KEY).distinct(),
    )
    # Files with the same content and compression share a "reading" key, so they are decoded and parsed only once.
    parse_key = concat_ws(".", sha1("file_hash"), compression(col("file_path")))
    pending = rdf_files.join(
        FILE_LOADS.read(tables).filter(col("status") == "completed"),
        _FILE_KEY,
        "left_anti",
    )
    pending = pending.withColumn("reading", parse_key)
    lines = materialize(_parse_file_lines(pending, blobs, base_iri))
    load_statuses, counts = materialize_measuring(
        _compute_load_statuses(pending, lines, fail_on_error).withColumn(
            "version", lit(tables.version)
        ),
        loaded_files=count_if(isnull("reason")),
        failed_files=count("reason"),
    )
    default_graph = concat(lit(f"<{graph_prefix}"), "dataset", lit(">"))
    statements = fan_out_join(
        load_statuses.filter(isnull("reason")), lines.filter("is_valid"), ["reading"]
    )
    statements = statements.withColumn(
        "graph_term", coalesce("graph_term", default_graph)
    )
    run_concurrently(
        tables.spark,
        lambda: tables.append(
            "loaded", statements.select(*_STATEMENT_KEY, "file_path", "file_hash")
        ),
        lambda: tables.replace(
            "failed_files",
            load_statuses.dropna(subset="reason").select(*_FILE_KEY, "reason"),
        ),
        lambda: FILE_LOADS.upsert(tables, load_statuses.drop("reading")),
    )
    tables.compact("loaded", _STATEMENT_SCHEMA)
    tables.commit()
    current = skew_join(
        tables.read("loaded", _STATEMENT_SCHEMA), rdf_files, _FILE_KEY, "left_semi"
    )
    deduplicated = (
        group_by_hashed(current, _STATEMENT_KEY)
        .agg(F.min("file_path").alias("file_path"))
        .drop("key_hash")
    )
    return finished("graph load", deduplicated, **counts)


def _parse_file_lines(files: DataFrame, blobs: DataFrame, base_iri: str) -> DataFrame:
    parse_keys = files.select(
        content_key(col("file_hash")).alias("object_key"), "reading"
    ).distinct()
    contents = parse_keys.join(blobs, "object_key").select(
        col("reading").alias("object_key"),
        col("reading").alias("file_path"),
        "content_bytes",
    )
    blocks = repartition_for_parallelism(
        decode_objects(contents), "object_key", "first_line_no"
    )
    lines = text_lines(blocks).withColumnRenamed("object_key", "reading")
    return ntriples.parse_lines(lines, base_iri).drop("line_text")


def _compute_load_statuses(
    files: DataFrame, lines: DataFrame, fail_on_error: bool
) -> DataFrame:
    is_invalid = ~col("is_valid")
    line_stats = lines.groupBy("reading").agg(
        count_if("is_valid").alias("records"),
        count_if(is_invalid).alias("bad_lines"),
        F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
        count("problem").alias("problems"),
    )
    failure_reason = (
        when(isnull("records"), "missing")
        .when(col("problems") > 0, "undecodable")
        .when(lit(fail_on_error), concat(lit("bad line "), "first_bad_line"))
    )
    return skew_join(files, line_stats, ["reading"], "left").select(
        *_FILE_KEY,
        when(failure_reason.isNull(), "completed").otherwise("failed").alias("status"),
        failure_reason.alias("reason"),
        when(failure_reason.isNull(), col("records")).otherwise(0).alias("records"),
        "bad_lines",
        "reading",
    )
