"""Jobs that prepare bulk loads and report on them. Each writes to named subdirectories of ``output``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    md5,
    when,
)

from stowline.functions.loads import LoaderSettings, job_key, job_status, load_uri
from stowline.jobs.results import JobResult, finished
from stowline.operators import load_planning, loader_status
from stowline.operators.ledger import apply_status_report
from stowline.sinks.files import (
    choose_writers,
    write_csv,
    write_formats,
    write_json_lines,
    write_lines,
    write_table,
)
from stowline.sources import polls as poll_source
from stowline.storage.parallel import run_concurrently
from stowline.storage.saved_ledger import SavedLedger
from stowline.storage.workspace import materialize_measuring

_PROVISIONAL_ID_PREFIX = "provisional-"

# Maps status report column names to TSV header names.
_TSV_HEADER = {
    "load_id": "LOAD_ID",
    "status": "STATUS",
    "total_records": "TOTAL_RECORDS",
    "parsing_errors": "PARSING_ERRORS",
    "insert_errors": "INSERT_ERRORS",
    "duplicates": "DUPLICATES",
    "time_spent": "TIME_SPENT",
    "source_uri": "SOURCE",
}


def submit_loads(
    candidates: DataFrame,
    ledger: SavedLedger,
    output: str,
    *,
    settings: LoaderSettings,
    now: int,
    staging_folder: str | None = None,
) -> JobResult:
    """Write the ``requests`` and ``staging_copies`` for all new loads and record them as submitted.

    Outputs are written to ``<output>/submission-<number>``, using the submission number reported in the
    result. Candidates in an unsupported format are written to its ``unsupported`` subdirectory. The ledger
    is committed last: a run interrupted before the commit is retried under the same number, while a rerun
    after it gets a new number and has nothing left to submit. Each job has a provisional load id until
    :func:`attach_load_ids` replaces it.
    """
    submission = ledger.version() + 1
    output = f"{output}/submission-{submission:08d}"
    decisions, counts = materialize_measuring(
        load_planning.decide_submissions(
            candidates, ledger.jobs(), settings, staging_folder
        ),
        submitted=count_if(col("decision") == "submit"),
        unsupported=count_if(col("decision") == "unsupported"),
    )
    submitted = decisions.filter(col("decision") == "submit")
    unsupported = decisions.filter(col("decision") == "unsupported").select(
        candidates.columns
    )
    run_concurrently(
        candidates.sparkSession,
        lambda: write_table(unsupported, f"{output}/unsupported"),
        lambda: write_table(
            load_planning.staging_copies(submitted, staging_folder),
            f"{output}/staging_copies",
        ),
        lambda: write_lines(submitted.select("request_json"), f"{output}/requests"),
    )
    fields = (
        "job_key",
        "source_uri",
        "graph_uri",
        "rdf_format",
        "file_path",
        "dataset",
        "stage",
    )
    submission_columns = {
        "load_id": _provisional_load_id(),
        "status": lit("submitted"),
        "submitted_at": lit(now),
    }
    ledger.put(
        submitted.withColumns(submission_columns).select(*fields, *submission_columns)
    )
    result = decisions.select(
        "candidate_id", "rdf_format", "decision", "load_uri", "request_json"
    )
    return finished("load submission", result, submission=submission, **counts)


def attach_load_ids(
    candidates: DataFrame,
    ledger: SavedLedger,
    polls: DataFrame,
    output: str,
    *,
    former_load_ids: DataFrame | None = None,
    staging_folder: str | None = None,
) -> JobResult:
    """Replace the provisional load ids recorded by :func:`submit_loads` with loader-assigned ids.

    Matched jobs are refreshed from their load's current report. Loads already in the ledger or in
    ``former_load_ids`` are excluded from matching. Unmatched jobs and loads are written to ``waiting_jobs``
    and ``unclaimed_loads`` under ``output``; a later run considers only those.
    """
    provisional_jobs = ledger.entries().filter(
        col("load_id").startswith(_PROVISIONAL_ID_PREFIX)
    )
    requests = candidates.select(
        _provisional_load_id().alias("load_id"),
        *load_planning.REQUEST_ORDER,
        "endpoint",
        load_uri(staging_folder).alias("load_uri"),
    )
    used_ids = ledger.jobs().select("load_id")
    if former_load_ids is not None:
        used_ids = used_ids.union(former_load_ids.select("load_id"))
    has_job = isnotnull("job_key")
    has_load = isnotnull("load_id")
    match_results, counts = materialize_measuring(
        load_planning.match_jobs_to_loads(
            provisional_jobs.join(requests, "load_id").drop("load_id"),
            loader_status.unclaimed_loads(polls, used_ids),
        ),
        attached_jobs=count_if(has_job & has_load),
        waiting_jobs=count_if(~has_load),
        unclaimed_loads=count_if(~has_job),
    )
    match_keys = match_results.select("endpoint", "load_uri", "job_key", "load_id")
    run_concurrently(
        ledger.spark,
        lambda: write_table(
            match_keys.filter(~has_load).drop("load_id"), f"{output}/waiting_jobs"
        ),
        lambda: write_table(
            match_keys.filter(~has_job).drop("job_key"), f"{output}/unclaimed_loads"
        ),
    )
    if counts["attached_jobs"]:
        ledger.edit(apply_status_report(match_results.filter(has_job & has_load)))
    status = (
        when(has_load, job_status(col("report.status")))
        .otherwise(col("status"))
        .alias("status")
    )
    result = match_results.filter(has_job).select(
        "candidate_id", "job_key", "load_uri", "load_id", status
    )
    return finished("load id attachment", result, **counts)


def plan_staging(
    candidates: DataFrame,
    objects: DataFrame,
    output: str,
    *,
    staging_folder: str | None,
) -> JobResult:
    """Write pending copies to ``staging_copies``. The plan is empty if no staging folder is set."""
    copies = load_planning.staging_copies(candidates, staging_folder, objects)
    return finished("staging plan", write_table(copies, f"{output}/staging_copies"))


def plan_backlog(
    files: DataFrame, jobs: DataFrame, output: str, *, store_uri: str, graph_prefix: str
) -> JobResult:
    """Write the ``load_list`` of RDF files not yet loaded into their dataset's graph."""
    backlog = load_planning.find_load_backlog(files, jobs, store_uri, graph_prefix)
    return finished("load backlog", write_table(backlog, f"{output}/load_list"))


def flatten_polls(polls: DataFrame, output: str) -> JobResult:
    """Return deduplicated status reports as typed columns and quarantine other responses in ``other_answers``."""
    parsed, counts = materialize_measuring(
        poll_source.parse_polls(polls.distinct()),
        other_answers=count_if(~col("is_report")),
    )
    write_table(poll_source.other_answers(parsed), f"{output}/other_answers")
    return finished("poll flattening", poll_source.filter_reports(parsed), **counts)


def export_status_report(
    polls: DataFrame,
    output: str,
    *,
    load_ids: Sequence[str] = (),
    limit: int | None = None,
    formats: str | Sequence[str] = "tsv",
) -> JobResult:
    """Export the status of the given loads (default: all) as TSV or JSON. ``limit`` keeps the first N by load id."""
    writers = choose_writers(
        {"tsv": _write_status_tsv, "json": write_json_lines}, formats
    )
    if load_ids:
        polls = polls.filter(col("load_id").isin(*load_ids))
    report = loader_status.status_report(polls)
    if limit:
        report = report.orderBy("load_id").limit(limit)
    report, counts = materialize_measuring(report, loads=count("*"))
    write_formats(report, output, writers)
    return finished("status report", report, **counts)


def _provisional_load_id() -> Column:
    """Build a placeholder load id that identifies the candidate a job was submitted for."""
    return concat(lit(_PROVISIONAL_ID_PREFIX), "candidate_id", lit("-"), md5(job_key()))


def _write_status_tsv(report: DataFrame, path: str) -> None:
    write_csv(
        report.select(*_TSV_HEADER).toDF(*_TSV_HEADER.values()), path, separator="\t"
    )
