"""Queries that plan bulk loads and monitor loader status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.functions import loads
from stowline.functions.file_types import (
    UNSUPPORTED,
    is_line_based_rdf,
    is_rdf,
    loader_format,
)
from stowline.jobs import graph_loading, loading
from stowline.operators import load_planning, loader_status
from stowline.plans import inputs, site
from stowline.sources.tables import (
    BUCKET_OBJECTS,
    CONTENT_BLOBS,
    LEDGER_WRITES,
    LOAD_CANDIDATES,
    STATUS_POLLS,
)
from stowline.storage.saved_ledger import SavedLedger
from stowline.storage.workspace import work_folder


def bulk_load_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission decision for each candidate file, with the load request if submitted."""
    return _submit_candidates(
        spark, data_dir, inputs.create_saved_ledger(spark, data_dir)
    )


def load_id_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each newly submitted job with its loader-assigned load ID, if any."""
    ledger = inputs.create_saved_ledger(spark, data_dir)
    _submit_candidates(spark, data_dir, ledger)
    return loading.attach_load_ids(
        LOAD_CANDIDATES.read(spark, data_dir),
        ledger,
        STATUS_POLLS.read(spark, data_dir),
        work_folder(spark, "attachment"),
        former_load_ids=LEDGER_WRITES.read(spark, data_dir),
        staging_folder=site.STAGING_FOLDER,
    ).rows


def dataset_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load statements from each dataset's current N-Triples and N-Quads files, all-or-nothing per file."""
    return graph_loading.load_graphs(
        inputs.read_current_files(spark, data_dir, named=is_line_based_rdf),
        CONTENT_BLOBS.read(spark, data_dir),
        work_folder(spark, "graphs"),
        base_iri=site.BASE_IRI,
        graph_prefix=site.GRAPH_PREFIX,
    ).rows


def load_format_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each candidate's RDF format and flag whether the loader supports it."""
    rdf_format = loader_format(col("file_path")).alias("rdf_format")
    formats = LOAD_CANDIDATES.read(spark, data_dir).select("candidate_id", rdf_format)
    return formats.withColumn("loadable", col("rdf_format") != UNSUPPORTED)


def unloaded_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate files not yet loaded into their target graph."""
    jobs = inputs.read_ledger_jobs(spark, data_dir, "status")
    unloaded_files = load_planning.find_unloaded_files(
        LOAD_CANDIDATES.read(spark, data_dir), jobs
    )
    return unloaded_files.select("candidate_id", "job_key", "file_path")


def staging_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the staging copies still needed to restore compressed objects' file extensions for the loader."""
    return loading.plan_staging(
        LOAD_CANDIDATES.read(spark, data_dir),
        BUCKET_OBJECTS.read(spark, data_dir),
        work_folder(spark, "staging"),
        staging_folder=site.STAGING_FOLDER,
    ).rows


def admit_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pending loads in request order and admit them while their loader's queue depth is below 30."""
    return load_planning.admit_loads(
        LOAD_CANDIDATES.read(spark, data_dir),
        inputs.read_ledger_jobs(spark, data_dir, "status"),
        queue_status(spark, data_dir),
    )


def manifest_load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's current RDF files that are not yet loaded into its graph."""
    return loading.plan_backlog(
        inputs.read_current_files(spark, data_dir, named=is_rdf),
        inputs.read_ledger_jobs(spark, data_dir, "status"),
        work_folder(spark, "backlog"),
        store_uri=site.VAULT_URI,
        graph_prefix=site.GRAPH_PREFIX,
    ).rows


def rdf_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's current RDF files by state: loaded, failed, in flight or unsubmitted."""
    jobs = inputs.read_ledger_jobs(spark, data_dir, "source_uri", "status")
    return load_planning.compute_load_coverage(
        inputs.read_current_files(spark, data_dir, named=is_rdf), jobs, site.VAULT_URI
    )


def status_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw loader status payloads into typed columns."""
    reports = loading.flatten_polls(
        _read_polls(spark, data_dir), work_folder(spark, "polls")
    ).rows
    return reports.select(
        "poll_id",
        "load_id",
        "status",
        "start_time",
        "total_records",
        "loaded_records",
        "error_details",
        col("errors.code").alias("error_code"),
        col("errors.message").alias("error_message"),
    )


def loader_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each load's status, counts, errors and source URI as TSV and JSON."""
    output_dir = work_folder(spark, "status-report")
    return loading.export_status_report(
        _read_polls(spark, data_dir), output_dir, formats=["tsv", "json"]
    ).rows


def load_wait_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of polling each load with a one-hour timeout."""
    return loader_status.compute_wait_outcomes(_read_polls(spark, data_dir))


def status_cache_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each cached load status is still fresh or must be refetched."""
    return loader_status.check_cache_freshness(_read_polls(spark, data_dir), site.NOW)


def loader_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the loaders' known loads by source URI."""
    return loader_status.group_loads_by_source(_read_polls(spark, data_dir))


def known_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per known load with its source URI and status, without grouping by source."""
    return loader_status.get_known_loads(_read_polls(spark, data_dir))


def queue_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaders' existing loads for each candidate file."""
    load_uri = loads.load_uri(site.STAGING_FOLDER).alias("load_uri")
    files = LOAD_CANDIDATES.read(spark, data_dir).select("candidate_id", load_uri)
    return loader_status.count_known_loads(files, _read_polls(spark, data_dir))


def queue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each loader's loads by status and flag whether its queue is full."""
    return loader_status.summarize_queues(_read_polls(spark, data_dir))


def _submit_candidates(
    spark: SparkSession, data_dir: str, ledger: SavedLedger
) -> DataFrame:
    return loading.submit_loads(
        LOAD_CANDIDATES.read(spark, data_dir),
        ledger,
        work_folder(spark, "submissions"),
        settings=loads.LoaderSettings(site.LOADER_ROLE, site.LOADER_REGION),
        now=site.NOW,
        staging_folder=site.STAGING_FOLDER,
    ).rows


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return STATUS_POLLS.read_for_parsing(spark, data_dir)
