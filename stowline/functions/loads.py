"""Constants and column expressions for bulk loads: job keys, statuses, progress, staging and requests."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    struct,
    to_json,
    try_divide,
    url_encode,
    when,
    zeroifnull,
)

from stowline.functions.file_types import LOADER_FORMATS, ending
from stowline.functions.paths import clean_path
from stowline.functions.text import regexp_extract_or_null, map_lookup

# Loader statuses and their mapping to ledger statuses.
LOAD_IN_QUEUE = "LOAD_IN_QUEUE"
LOAD_IN_PROGRESS = "LOAD_IN_PROGRESS"
LOAD_COMPLETED = "LOAD_COMPLETED"
LOAD_FAILED = "LOAD_FAILED"
LOAD_CANCELLED = "LOAD_CANCELLED_BY_USER"
UNKNOWN = "UNKNOWN"
JOB_STATUSES = {
    LOAD_IN_QUEUE: "queued",
    LOAD_IN_PROGRESS: "running",
    LOAD_COMPLETED: "completed",
    LOAD_FAILED: "failed",
}
ACTIVE_STATUSES = ("queued", "running", LOAD_IN_QUEUE, LOAD_IN_PROGRESS)
IN_FLIGHT_STATUSES = ("submitted", *ACTIVE_STATUSES)
FINISHED_STATUSES = ("completed", "failed")
CANCELLABLE_STATUSES = ("LOAD_NOT_STARTED", LOAD_IN_QUEUE, LOAD_IN_PROGRESS)

# Parallelism levels the loader accepts, and the compression codecs it detects from a key's extension.
PARALLELISM_LEVELS = ("LOW", "MEDIUM", "HIGH", "OVERSUBSCRIBE")
LOADER_COMPRESSIONS = ("gz", "bz2")


def job_key() -> Column:
    """Build the key that identifies a job from its ``source_uri`` and target graph."""
    return concat(col("source_uri"), lit("|"), coalesce("graph_uri", lit("default")))


def cancel_url() -> Column:
    """Build the URL of the DELETE request that cancels a row's ``load_id`` at its ``endpoint``."""
    load_id = replace(url_encode("load_id"), lit("+"), lit("%20"))
    return concat(lit("https://"), "endpoint", lit(":8182/loader?loadId="), load_id)


def status_or_unknown(loader_status: Column) -> Column:
    """Return the loader status, or ``UNKNOWN`` if it is null."""
    return coalesce(loader_status, lit(UNKNOWN))


def job_status(loader_status: Column) -> Column:
    """Map a loader status to a ledger status. Unmapped statuses pass through unchanged."""
    return coalesce(
        map_lookup(loader_status, JOB_STATUSES), status_or_unknown(loader_status)
    )


def progress_percent() -> Column:
    """Return the integer percentage of a job's records loaded, or 0 if either count is missing."""
    loaded_fraction = try_divide(col("loaded_records"), col("total_records"))
    return (zeroifnull(loaded_fraction) * 100).try_cast("bigint")


def duration(now: int) -> Column:
    """Return the seconds from a job's start (or submission) to its end, or to ``now`` if it is unfinished."""
    end = coalesce("completed_at", "failed_at", lit(now))
    return end - coalesce("started_at", "submitted_at")


def job_time() -> Column:
    """Return the timestamp, in epoch seconds, used to compute a job's age; 0 means unknown."""
    return coalesce("completed_at", "failed_at", "submitted_at")


def status_lifetime(loader_status: Column) -> Column:
    """Return the TTL of a fetched status in seconds, or null for a terminal status."""
    return (
        when(
            (loader_status == LOAD_COMPLETED) | loader_status.contains("FAILED"),
            lit(None),
        )
        .when(loader_status.isin(LOAD_IN_PROGRESS, LOAD_IN_QUEUE), 60)
        .otherwise(300)
    )


def _object_key(uri: Column) -> Column:
    return regexp_extract_or_null(uri, r"(?s)\As3://[^/]+/(.+)")


def needs_staging(source_uri: Column, file_path: Column) -> Column:
    """Return whether a compressed file's object key lacks the extension the loader needs to detect its codec."""
    key = _object_key(source_uri)
    codec = ending(file_path, LOADER_COMPRESSIONS)
    return (
        codec.isNotNull()
        & key.isNotNull()
        & ~codec.eqNullSafe(ending(key, LOADER_COMPRESSIONS))
    )


def staged_uri(
    source_uri: Column, file_path: Column, staging_folder: str | None
) -> Column:
    """Return the staging URI with the file's extension; null if staging is not needed or no folder is set."""
    if not staging_folder:
        return lit(None).cast("string")
    target_uri = concat(
        lit(staging_folder.rstrip("/") + "/"),
        clean_path(_object_key(source_uri)),
        regexp_extract(file_path, r"(?:\.[^./]+){1,2}\z", 0),
    )
    return when(needs_staging(source_uri, file_path), target_uri)


def load_uri(staging_folder: str | None) -> Column:
    """Return the URI to load a candidate from: its staged copy if there is one, otherwise its source."""
    source_uri = col("source_uri")
    return coalesce(
        staged_uri(source_uri, col("file_path"), staging_folder), source_uri
    )


@dataclass(frozen=True)
class LoaderSettings:
    """Settings shared by all load requests in a submission."""

    role: str
    region: str
    parallelism: str = "MEDIUM"
    fail_on_error: bool = True
    queue_request: bool = False
    single_cardinality: bool = False

    def __post_init__(self):
        if self.parallelism not in PARALLELISM_LEVELS:
            raise ValueError(
                f"parallelism must be one of {', '.join(PARALLELISM_LEVELS)}"
            )


def build_load_request(
    source: Column, rdf_format: Column, graph_uri: Column, settings: LoaderSettings
) -> Column:
    """Build the JSON body of a load request; null if the loader doesn't support the format."""

    def format_flag(value: bool) -> Column:
        return lit("TRUE" if value else "FALSE")

    fields = {
        "source": source,
        "format": rdf_format,
        "iamRoleArn": lit(settings.role),
        "region": lit(settings.region),
        "failOnError": format_flag(settings.fail_on_error),
        "parallelism": lit(settings.parallelism),
        "queueRequest": format_flag(settings.queue_request),
        "updateSingleCardinalityProperties": when(
            lit(settings.single_cardinality), format_flag(True)
        ),
        "parserConfiguration": when(
            graph_uri.isNotNull(), struct(graph_uri.alias("namedGraphUri"))
        ),
    }
    body = struct(*(value.alias(name) for name, value in fields.items()))
    return when(
        rdf_format.isin(*LOADER_FORMATS.values()),
        to_json(body, {"ignoreNullFields": "true"}),
    )
