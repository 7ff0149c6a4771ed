"""Tests for the persisted ledger and the load submission and reporting jobs."""

import json
from datetime import UTC, datetime

import pytest

from stowline.functions.loads import LoaderSettings
from stowline.jobs import ledger as ledger_jobs
from stowline.jobs import loading
from stowline.jobs.cancelling import CANCEL_REQUEST_SCHEMA, cancel_loads
from stowline.operators.ledger import (
    JOB_FIELDS,
    get_current_jobs,
    filter_jobs_by_status,
)
from stowline.sources.tables import (
    BUCKET_OBJECTS,
    LEDGER_WRITES,
    LOAD_CANDIDATES,
    STATUS_POLLS,
)
from stowline.storage.saved_ledger import SavedLedger
from stowline.storage.saved_tables import SavedTables
from tests.support import assert_same_rows, to_multiset, create_df, read_output_lines

SETTINGS = LoaderSettings("role", "region")


def writes(spark, *rows):
    """Build ledger writes from (write ID, source, status) tuples. A status of None marks a deletion."""
    defaults = {"rdf_format": "turtle", "submitted_at": 100}
    records = [
        defaults
        | {
            "write_id": write_id,
            "load_id": source,
            "source_uri": source,
            "status": status or "",
            "removed": not status,
        }
        for write_id, source, status in rows
    ]
    return create_df(spark, LEDGER_WRITES, records)


def polls(spark, **reports):
    responses = {
        load_id: json.dumps({"payload": {"overallStatus": report}})
        for load_id, report in reports.items()
    }
    polled_at = datetime.fromtimestamp(500, UTC)
    return create_df(
        spark,
        STATUS_POLLS,
        [
            (i, "e", load_id, polled_at, responses[load_id])
            for i, load_id in enumerate(responses)
        ],
    )


def statuses(ledger: SavedLedger) -> dict[str, str]:
    return dict(
        SavedLedger(ledger.spark, ledger.path)
        .jobs()
        .select("source_uri", "status")
        .collect()
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return SavedLedger(spark, str(tmp_path / "ledger"))


def test_ledger_handles_out_of_order_and_duplicate_batches(spark, ledger):
    older_df = writes(spark, (1, "a", "queued"), (2, "b", "queued"))
    newer_df = writes(spark, (3, "a", "failed"), (4, "b", None))
    assert statuses(ledger) == {}
    for batch_df in (newer_df, older_df, newer_df, older_df):
        ledger.apply(batch_df)
    assert statuses(ledger) == {"a": "failed"}
    ledger.apply(writes(spark, (5, "b", "running")))
    ledger.remove(
        create_df(spark, "job_key string", [("a|default",), ("absent|default",)])
    )
    assert statuses(ledger) == {"b": "running"}


def test_interrupted_batch_leaves_ledger_unchanged(spark, ledger, stop_before_commit):
    ledger.apply(writes(spark, (1, "a", "queued")))
    with stop_before_commit():
        ledger.apply(writes(spark, (2, "a", "failed"), (3, "b", "queued")))
    assert statuses(ledger) == {"a": "queued"}


def test_refresh_copies_errors_and_persists_across_reruns_and_replays(spark, ledger):
    batch_df = writes(
        spark, (1, "a", "running"), (2, "b", "queued"), (3, "c", "submitted")
    )
    failure = {"status": "LOAD_FAILED", "errors": {"code": "E", "message": "m"}}
    polls_df = polls(
        spark,
        a=failure,
        b={"status": "LOAD_IN_PROGRESS"},
        c={"status": "LOAD_COMPLETED"},
    )
    ledger.apply(batch_df)
    assert ledger_jobs.refresh(ledger, polls_df).figures == {"refreshed_jobs": 2}
    assert_same_rows(
        filter_jobs_by_status(ledger.jobs(), "finished").select("failed_at", "errors"),
        [(500, ("E", "m"))],
    )
    refreshed_jobs = to_multiset(ledger.jobs())
    ledger.apply(batch_df)
    ledger_jobs.refresh(ledger, polls_df)
    assert to_multiset(ledger.jobs()) == refreshed_jobs
    ledger_jobs.refresh(ledger, polls_df, include_submitted=True)
    assert statuses(ledger) == {"a": "failed", "b": "running", "c": "completed"}


def test_expired_jobs_are_counted_once_and_stay_deleted_after_replay(spark, ledger):
    batch_df = writes(spark, (1, "a", "queued"), (2, "a", "running"))
    ledger.apply(batch_df)
    removed_counts = [
        ledger_jobs.remove_expired_jobs(ledger, now=now, max_age=50).figures[
            "removed_jobs"
        ]
        for now in (150, 151, 151)
    ]
    ledger.apply(batch_df)
    assert (removed_counts, statuses(ledger)) == ([0, 1, 0], {})


def test_export_formats(spark, tmp_path):
    jobs_df = get_current_jobs(writes(spark, (1, "a", "completed"), (2, "b", "failed")))
    ledger_jobs.export_completed(
        jobs_df, str(tmp_path), now=130, formats=["csv", "json"]
    )
    assert set(read_output_lines(tmp_path / "csv")) == {
        "load_id,source_uri,graph_uri,status,duration",
        "a,a,,completed,30",
    }
    assert [
        tuple(json.loads(line)) for line in read_output_lines(tmp_path / "json")
    ] == [JOB_FIELDS]
    with pytest.raises(ValueError, match="format"):
        ledger_jobs.export_completed(jobs_df, str(tmp_path), now=130, formats="xml")


def test_submission_recovers_from_interruption_without_duplicates(
    spark, ledger, tmp_path, stop_before_commit
):
    requested_at = datetime(2025, 1, 1, tzinfo=UTC)
    files = [
        ("s3://b/1", "a.nt.gz"),
        ("s3://b/1", "again.nt.gz"),
        ("s3://b/2", "b.hdt"),
        ("s3://b/3", "retry.ttl"),
    ]
    candidates_df = create_df(
        spark,
        LOAD_CANDIDATES,
        [(i, "e", *file, None, "d", "s", requested_at) for i, file in enumerate(files)],
    )
    ledger.apply(writes(spark, (7, "s3://b/3", "failed")))

    def submit(output_name: str):
        output_dir = str(tmp_path / output_name)
        return loading.submit_loads(
            candidates_df,
            ledger,
            output_dir,
            settings=SETTINGS,
            now=9,
            staging_folder="s3://stage/",
        )

    with stop_before_commit():
        submit("first")
    assert submit("first").figures == {
        "submission": 2,
        "submitted": 2,
        "unsupported": 1,
    }
    assert submit("first").figures == {
        "submission": 3,
        "submitted": 0,
        "unsupported": 1,
    }
    submission_dir = tmp_path / "first/submission-00000002"
    request_sources = [
        json.loads(line)["source"]
        for line in read_output_lines(submission_dir / "requests")
    ]
    assert sorted(request_sources) == ["s3://b/3", "s3://stage/1.nt.gz"]
    assert_same_rows(
        spark.read.parquet(str(submission_dir / "staging_copies")),
        [("s3://b/1", "s3://stage/1.nt.gz", 1)],
    )
    assert_same_rows(
        spark.read.parquet(str(submission_dir / "unsupported")).select("file_path"),
        [("b.hdt",)],
    )
    assert statuses(ledger) == {"s3://b/1": "submitted", "s3://b/3": "submitted"}
    assert submit("second").figures["submitted"] == 0
    assert read_output_lines(tmp_path / "second/submission-00000004/requests") == []
    objects_df = create_df(spark, BUCKET_OBJECTS, [])
    assert loading.plan_staging(
        candidates_df, objects_df, str(tmp_path), staging_folder=None
    ).rows.isEmpty()


def test_status_report_applies_id_filter_and_limit_and_writes_tsv(spark, tmp_path):
    polls_df = polls(
        spark, a={}, b={"status": "LOAD_COMPLETED", "totalRecords": 5}, c={}
    )
    loading.export_status_report(polls_df, str(tmp_path), load_ids=["c", "b"], limit=1)
    assert read_output_lines(tmp_path / "tsv") == [
        "LOAD_ID\tSTATUS\tTOTAL_RECORDS\tPARSING_ERRORS\tINSERT_ERRORS\tDUPLICATES\tTIME_SPENT\tSOURCE",
        "b\tLOAD_COMPLETED\t5\t0\t0\t0\t0\tN/A",
    ]


def test_non_report_responses_are_quarantined(spark, tmp_path):
    assert loading.flatten_polls(polls(spark, a={}, b=None), str(tmp_path)).figures == {
        "other_answers": 1
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "other_answers")),
        [(1, "b", '{"payload": {"overallStatus": null}}')],
    )


def test_submitted_jobs_can_be_refreshed_after_attaching_load_ids(
    spark, ledger, tmp_path, stop_before_commit
):
    request_times = [
        datetime.fromtimestamp(epoch_seconds, UTC) for epoch_seconds in (30, 10, 20)
    ]
    rows = [
        (i, "e", "s3://b/f", "f.nt", f"g{i}", "d", "s", requested_at)
        for i, requested_at in enumerate(request_times, 1)
    ]
    candidates_df = create_df(spark, LOAD_CANDIDATES, rows)
    output_dir = str(tmp_path)
    ledger.apply(writes(spark, (1, "old", "failed")))
    loading.submit_loads(candidates_df, ledger, output_dir, settings=SETTINGS, now=9)
    running = {"status": "LOAD_IN_PROGRESS", "fullUri": "s3://b/f"}
    polls_df = polls(
        spark, y=running, x=running, old=running, stray={"fullUri": "s3://b/other"}
    )

    with stop_before_commit():
        loading.attach_load_ids(candidates_df, ledger, polls_df, output_dir)
    result = loading.attach_load_ids(candidates_df, ledger, polls_df, output_dir)
    assert result.figures == {
        "attached_jobs": 2,
        "waiting_jobs": 1,
        "unclaimed_loads": 1,
    }
    expected = [(1, None, "submitted"), (2, "x", "running"), (3, "y", "running")]
    assert_same_rows(result.rows.select("candidate_id", "load_id", "status"), expected)
    jobs_after_attach = to_multiset(ledger.jobs())
    loading.attach_load_ids(candidates_df, ledger, polls_df, output_dir)
    assert to_multiset(ledger.jobs()) == jobs_after_attach

    ledger_jobs.refresh(ledger, polls(spark, x={"status": "LOAD_COMPLETED"}))
    expected = [
        (None, "failed", None),
        ("g1", "submitted", None),
        ("g2", "completed", 500),
        ("g3", "running", 500),
    ]
    assert_same_rows(
        ledger.jobs().select("graph_uri", "status", "started_at"), expected
    )


def test_cancellation_interrupted_before_ledger_update_resumes_without_duplicate_requests(
    spark, tmp_path, monkeypatch
):
    ledger = SavedLedger(spark, str(tmp_path / "ledger"))
    output_dir = str(tmp_path / "cancellations")
    ledger.apply(
        writes(
            spark,
            (1, "a b&c", "running"),
            (2, "done", "queued"),
            (3, "lost", "submitted"),
        )
    )
    initial_statuses = statuses(ledger)
    load_ids_df = create_df(
        spark, "load_id string", zip(["a b&c", "a b&c", "done", "lost", "foreign"])
    )
    load_statuses = {
        "a b&c": "LOAD_IN_PROGRESS",
        "done": "LOAD_COMPLETED",
        "foreign": "LOAD_NOT_STARTED",
    }

    def cancel():
        return cancel_loads(
            ledger,
            polls(
                spark,
                **{
                    load_id: {"status": load_statuses[load_id]}
                    for load_id in load_statuses
                },
            ),
            load_ids_df,
            output_dir,
        )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SavedLedger, "edit", interrupt)
        cancel()
    assert statuses(ledger) == initial_statuses
    load_statuses["a b&c"] = "LOAD_CANCELLED_BY_USER"
    assert cancel().figures == {
        "new_requests": 0,
        "unknown_loads": 1,
        "refused_loads": 1,
        "cancelled_jobs": 1,
    }
    assert cancel().figures["cancelled_jobs"] == 0
    assert statuses(ledger) == initial_statuses | {"a b&c": "LOAD_CANCELLED_BY_USER"}
    expected_requests = [
        ("DELETE", f"https://e:8182/loader?loadId={load_id}")
        for load_id in ("a%20b%26c", "foreign")
    ]
    assert_same_rows(
        SavedTables(spark, output_dir)
        .read("requests", CANCEL_REQUEST_SCHEMA)
        .drop("load_id"),
        expected_requests,
    )
