"""Plan which files to load and when. ``jobs`` is the ledger, with at least job_key and status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    when,
)

from stowline.functions import loads
from stowline.functions.content import content_uri
from stowline.functions.file_types import (
    UNSUPPORTED,
    is_rdf,
    known_rdf_format,
    loader_format,
)
from stowline.operators.keyed import first_per_key, skew_join
from stowline.operators.ledger import filter_jobs_by_status
from stowline.operators.ordering import with_group_row_number
from stowline.storage.parallel import run_concurrently
from stowline.storage.workspace import materialize

REQUEST_ORDER = ("requested_at", "candidate_id")

# New loads are admitted until the queue reaches this length.
ADMISSION_LIMIT = 30


def find_unloaded_files(
    files: DataFrame, jobs: DataFrame, skip_in_flight: bool = False
) -> DataFrame:
    """Return the files that have no completed job for their source and graph, with ``job_key`` added."""
    blocking_jobs = filter_jobs_by_status(
        jobs, "completed", *(loads.IN_FLIGHT_STATUSES if skip_in_flight else ())
    )
    keyed = files.withColumn("job_key", loads.job_key())
    return skew_join(keyed, blocking_jobs.select("job_key"), ["job_key"], "left_anti")


def decide_submissions(
    candidates: DataFrame,
    jobs: DataFrame,
    settings: loads.LoaderSettings,
    staging_folder: str | None = None,
) -> DataFrame:
    """Add job_key, rdf_format and ``decision``, plus load_uri and request_json for candidates to submit.

    Only the earliest loadable candidate per job key is submitted, and none is if the
    ledger shows that job as completed or in flight.
    """
    keyed = candidates.withColumns(
        {"job_key": loads.job_key(), "rdf_format": loader_format(col("file_path"))}
    )
    is_loadable = col("rdf_format") != UNSUPPORTED
    earliest_per_key = (
        keyed.filter(is_loadable)
        .groupBy("job_key")
        .agg(F.min(struct(*REQUEST_ORDER))["candidate_id"].alias("earliest"))
        .join(jobs.select("job_key", "status"), "job_key", "left")
    )
    decision = (
        when(~is_loadable, "unsupported")
        .when(col("status") == "completed", "already_loaded")
        .when(col("status").isin(*loads.IN_FLIGHT_STATUSES), "in_flight")
        .when(col("candidate_id") != col("earliest"), "duplicate")
        .otherwise("submit")
    )
    should_submit = col("decision") == "submit"
    request = loads.build_load_request(
        col("load_uri"), col("rdf_format"), col("graph_uri"), settings
    )
    return (
        skew_join(keyed, earliest_per_key, ["job_key"], "left")
        .withColumn("decision", decision)
        .withColumn("load_uri", when(should_submit, loads.load_uri(staging_folder)))
        .withColumn("request_json", when(should_submit, request))
        .drop("earliest", "status")
    )


def match_jobs_to_loads(jobs: DataFrame, unclaimed_loads: DataFrame) -> DataFrame:
    """Match the nth requested job to the nth polled load per endpoint and load_uri, keeping all unmatched rows."""
    group_keys = ["endpoint", "load_uri"]
    jobs, unclaimed_loads = run_concurrently(
        jobs.sparkSession,
        lambda: with_group_row_number(
            materialize(jobs), group_keys, REQUEST_ORDER, "turn"
        ),
        lambda: with_group_row_number(
            materialize(unclaimed_loads),
            group_keys,
            ["first_polled_at", "load_id"],
            "turn",
        ),
    )
    return jobs.join(unclaimed_loads, [*group_keys, "turn"], "full")


def staging_copies(
    candidates: DataFrame, staging_folder: str | None, objects: DataFrame | None = None
) -> DataFrame:
    """Return the distinct staging copies that the candidates need, excluding those already in ``objects``."""
    staged_uri = loads.staged_uri(col("source_uri"), col("file_path"), staging_folder)
    copies = (
        candidates.select("source_uri", staged_uri.alias("staged_uri"))
        .dropna(subset="staged_uri")
        .groupBy("source_uri", "staged_uri")
        .agg(count("*").alias("candidate_count"))
    )
    if objects is None or not staging_folder:
        return copies
    scheme, _, location = staging_folder.partition("://")
    bucket = location.partition("/")[0]
    already_staged = objects.filter(col("bucket_name") == bucket).select(
        concat(lit(f"{scheme}://{bucket}/"), "object_key").alias("staged_uri")
    )
    return copies.join(already_staged.distinct(), "staged_uri", "left_anti").select(
        copies.columns
    )


def admit_loads(
    candidates: DataFrame,
    jobs: DataFrame,
    queues: DataFrame,
    limit: int = ADMISSION_LIMIT,
) -> DataFrame:
    """Rank each endpoint's pending loads in request order, and admit them until its queue reaches ``limit``."""
    loadable = candidates.filter(loader_format(col("file_path")) != UNSUPPORTED)
    pending = find_unloaded_files(loadable, jobs, skip_in_flight=True).select(
        "job_key", "endpoint", *REQUEST_ORDER
    )
    pending = first_per_key(pending, ["job_key"], REQUEST_ORDER).drop("job_key")
    ranked = with_group_row_number(pending, ["endpoint"], REQUEST_ORDER, "wait_no")
    return (
        skew_join(
            ranked, queues.select("endpoint", "queued_jobs"), ["endpoint"], "left"
        )
        .fillna(0, ["queued_jobs"])
        .select("candidate_id", "endpoint", "wait_no", "queued_jobs")
        .withColumn("admitted", col("queued_jobs") + col("wait_no") <= limit)
    )


def find_load_backlog(
    files: DataFrame, jobs: DataFrame, store_uri: str, graph_prefix: str
) -> DataFrame:
    """Return each dataset's RDF files that aren't yet loaded into the graph ``<graph_prefix><dataset>``."""
    sources = (
        _get_rdf_sources(files, store_uri)
        .groupBy(
            "dataset",
            "source_uri",
            concat(lit(graph_prefix), "dataset").alias("graph_uri"),
        )
        .agg(F.min("file_path").alias("file_path"))
    )
    return find_unloaded_files(sources, jobs).select(
        *sources.columns,
        known_rdf_format(col("file_path")).alias("rdf_format"),
        loads.needs_staging(col("source_uri"), col("file_path")).alias("needs_staging"),
    )


def compute_load_coverage(
    files: DataFrame, jobs: DataFrame, store_uri: str
) -> DataFrame:
    """Count each dataset's distinct RDF files that are loaded, failed, in flight or never submitted.

    A file's jobs count regardless of their target graph. ``jobs`` must also include ``source_uri``.
    """
    outcomes = jobs.groupBy("source_uri").agg(
        when(bool_or(col("status") == "completed"), "loaded")
        .when(bool_or(col("status") == "failed"), "failed")
        .otherwise("other")
        .alias("outcome")
    )
    counts = (
        count_if(col("outcome") == outcome).alias(f"{outcome}_files")
        for outcome in ("loaded", "failed", "other", "unsubmitted")
    )
    sources = (
        _get_rdf_sources(files, store_uri).select("dataset", "source_uri").distinct()
    )
    return (
        skew_join(sources, outcomes, ["source_uri"], "left")
        .fillna("unsubmitted", ["outcome"])
        .groupBy("dataset")
        .agg(count("*").alias("rdf_files"), *counts)
    )


def _get_rdf_sources(files: DataFrame, store_uri: str) -> DataFrame:
    rdf_files = files.filter(is_rdf(col("file_path")))
    return rdf_files.withColumn("source_uri", content_uri(store_uri, col("file_hash")))
