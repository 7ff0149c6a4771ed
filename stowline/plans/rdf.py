"""Queries that parse, encode, profile and sort RDF dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stowline.jobs import rdf
from stowline.operators import dictionary, rdf_profiles
from stowline.operators.keyed import estimate_partition_count
from stowline.plans import site
from stowline.plans.inputs import read_rdf_statements
from stowline.sinks.files import write_lines
from stowline.sources.ntriples import TRIPLE
from stowline.sources.tables import CONTENT_BLOBS, RDF_LINES
from stowline.sources.text_files import read_ranked_lines
from stowline.storage.workspace import work_folder

_IDS = tuple(dictionary.ID_COLUMNS.values())
_LINES_PER_RUN = 4096


def ntriples_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each statement into its RDF terms and flag malformed lines."""
    lines = RDF_LINES.read_for_parsing(spark, data_dir)
    return rdf.scan_statements(
        lines, work_folder(spark, "statements"), base_iri=site.BASE_IRI
    ).rows


def triple_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single triple store from the text of all dumps and return its encoded triples."""
    text_dir = _export_dump_lines(spark, data_dir)
    return rdf.build_store(
        spark, text_dir, work_folder(spark, "store"), base_iri=site.BASE_IRI
    ).triples.select(*_IDS)


def triple_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode one store per dump number, merge the stores and return the merged triples."""
    dump_stores_dir = work_folder(spark, "dump-stores")
    rdf.encode_store(
        read_rdf_statements(spark, data_dir),
        dump_stores_dir,
        base_iri=site.BASE_IRI,
        part_by="dump_no",
    )
    merged_store = rdf.merge_stores(
        spark, [dump_stores_dir], work_folder(spark, "merged-store")
    )
    return merged_store.decoded().select(*_IDS, *TRIPLE, "store_count")


def triple_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded triple with its rank in the store's predicate and object indexes."""
    return rdf.index_store(spark, _write_triple_store(spark, data_dir)).rows.drop(
        "part"
    )


def triple_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the encoded store as compressed N-Triples for bulk loading and return the exported lines."""
    return rdf.export_store(
        spark, _write_triple_store(spark, data_dir), work_folder(spark, "export")
    ).rows


def sort_lines_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all dumps as text, sort the text in place and return the lines with their ranks."""
    text_dir = _export_dump_lines(spark, data_dir)
    rdf.sort_text(spark, text_dir)
    return read_ranked_lines(spark, text_dir)


def store_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's dictionary section and dense ID."""
    terms = dictionary.build_dictionary(
        read_rdf_statements(spark, data_dir).withColumn("part", lit(0))
    )
    return terms.drop("part", "use_count")


def store_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact header counts for each dataset's store."""
    line_count = RDF_LINES.read(spark, data_dir).count()
    return rdf_profiles.compute_header_counts(
        read_rdf_statements(spark, data_dir), ["dataset"], line_count
    )


def store_header_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct triple and term counts per dataset and overall, to size stores before building them."""
    return rdf_profiles.estimate_counts(read_rdf_statements(spark, data_dir))


def predicate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and cardinality statistics for each predicate."""
    return rdf_profiles.profile_predicates(read_rdf_statements(spark, data_dir))


def frequent_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that appear as the object of at least 0.05% of statements."""
    frequent_terms = rdf_profiles.find_frequent_objects(
        read_rdf_statements(spark, data_dir), least_share=0.0005
    )
    return frequent_terms.withColumnRenamed("use_count", "count_estimate")


def dataset_linksets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links from each dataset to resources described by other datasets."""
    return rdf_profiles.compute_linksets(
        read_rdf_statements(spark, data_dir), site.vocabulary_term("type")
    )


def rdf_dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples added and removed between consecutive dumps of each dataset."""
    return rdf_profiles.diff_dumps(
        RDF_LINES.read_for_parsing(spark, data_dir), site.BASE_IRI
    )


def stored_rdf_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored N-Triples or N-Quads file, since a single malformed line fails the whole load."""
    return rdf_profiles.validate_stored_files(
        CONTENT_BLOBS.read_for_parsing(spark, data_dir)
    )


def _write_triple_store(spark: SparkSession, data_dir: str) -> str:
    path = work_folder(spark, "store")
    rdf.encode_store(read_rdf_statements(spark, data_dir), path, base_iri=site.BASE_IRI)
    return path


def _export_dump_lines(spark: SparkSession, data_dir: str) -> str:
    """Export deduplicated dump lines as size-bounded gzip text files that a job may modify.

    Chunks of adjacent lines stay in one partition. They share terms, so they compress well here and in later shuffles.
    """
    path = work_folder(spark, "dump-text")
    lines = RDF_LINES.read(spark, data_dir)
    chunked_lines = lines.select(
        *RDF_LINES.key,
        "line_text",
        expr(f"line_no DIV {_LINES_PER_RUN}").alias("run_no"),
    )
    deduplicated_lines = chunked_lines.repartition(
        estimate_partition_count(spark, lines.count()), "file_id", "run_no"
    ).distinct()
    write_lines(deduplicated_lines.select("line_text"), path, "gzip")
    return path
