"""Test queries against hand-computed results on both sides of each threshold."""

import json
from datetime import UTC, datetime

import pytest

from stowline.plans import catalog, ledger, loading
from stowline.plans.site import NOW
from tests.support import assert_same_rows, write_tables

QUEUED = "LOAD_IN_QUEUE"
RUNNING = "LOAD_IN_PROGRESS"
COMPLETED = "LOAD_COMPLETED"
FAILED = "LOAD_FAILED"
NO_REPORT = "no report"


def at(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def polls(*responses) -> list[tuple]:
    """Build status_polls rows from (endpoint, load ID, epoch seconds, status) tuples."""
    return [
        (
            poll_id,
            endpoint,
            load_id,
            at(epoch_seconds),
            "{}" if status == NO_REPORT else json.dumps(report(status)),
        )
        for poll_id, (endpoint, load_id, epoch_seconds, status) in enumerate(responses)
    ]


def report(status: str | None) -> dict:
    return {"payload": {"overallStatus": {"status": status}}}


def queued(endpoint: str, count: int) -> list[tuple]:
    return [(endpoint, f"{endpoint}-{i}", 0, QUEUED) for i in range(count)]


def writes(*rows: dict) -> list[dict]:
    defaults = {
        "removed": False,
        "load_id": "load",
        "rdf_format": "turtle",
        "submitted_at": NOW - 100,
    }
    return [
        defaults | {"write_id": write_id} | row for write_id, row in enumerate(rows)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_load_wait_times_out_only_after_one_hour(answer):
    polls_by_load = {
        "on time": [(0, RUNNING), (3600, RUNNING)],
        "late": [(0, RUNNING), (3600.5, None), (3700, COMPLETED)],
        "done late": [(0, QUEUED), (5000, COMPLETED)],
        "failed": [(0, "LOAD_FAILED_BADLY"), (10, FAILED), (20, COMPLETED)],
        "silent": [(7, NO_REPORT), (8, COMPLETED)],
    }
    poll_rows = polls(
        *(
            ("e", load_id, *poll)
            for load_id, load_polls in polls_by_load.items()
            for poll in load_polls
        )
    )
    expected = [
        ("on time", "waiting", 2, 3600),
        ("late", "timeout", 2, 3600),
        ("done late", "completed", 2, 5000),
        ("failed", "failed", 2, 10),
        ("silent", "no_status", 1, 0),
    ]
    assert_same_rows(
        answer(loading.load_wait_outcome, status_polls=poll_rows * 2), expected
    )


def test_admits_loads_up_to_queue_depth_of_thirty(answer):
    requests = [
        ("a", "twice", 5),
        ("a", "first", 1),
        ("a", "twice", 2),
        ("a", "third", 2),
        ("a", "done", 0),
    ]
    requests += [("a", "x.HDT.gz", 0), ("full", "other", 0), ("idle", "retry", 0)]
    candidates = [
        (i, endpoint, name, name, None, "d", "s", at(epoch_seconds))
        for i, (endpoint, name, epoch_seconds) in enumerate(requests)
    ]
    jobs = writes(
        {"source_uri": "done", "status": "submitted"},
        {"source_uri": "retry", "status": "failed"},
    )
    poll_rows = polls(*queued("a", 28), *queued("full", 30))
    assert_same_rows(
        answer(
            loading.admit_loads,
            load_candidates=candidates,
            ledger_writes=jobs,
            status_polls=poll_rows,
        ),
        [
            (1, "a", 1, 28, True),
            (2, "a", 2, 28, True),
            (3, "a", 3, 28, False),
            (6, "full", 1, 30, False),
            (7, "idle", 1, 0, True),
        ],
    )


def test_queue_is_full_at_sixty_queued_loads(answer):
    other_responses = [
        ("a", "a-0", 1, RUNNING),
        ("a", "x", 0, COMPLETED),
        ("a", "y", 0, FAILED),
        ("a", "z", 0, None),
    ]
    poll_rows = polls(
        *queued("a", 60),
        *other_responses,
        *queued("b", 60),
        ("b", "b-0", 1, NO_REPORT),
        ("c", "w", 0, NO_REPORT),
    )
    expected = [
        ("a", 63, 1, 59, 1, 1, False),
        ("b", 60, 0, 60, 0, 0, True),
        ("c", 0, 0, 0, 0, 0, False),
    ]
    assert_same_rows(answer(loading.queue_status, status_polls=poll_rows), expected)


def test_cached_status_expires_at_ttl(answer):
    cases = [
        (QUEUED, 59, 60, True),
        (RUNNING, 60, 60, False),
        ("OTHER", 299, 300, True),
        (None, 300, 300, False),
    ]
    cases += [
        (COMPLETED, 10**6, None, True),
        ("X_FAILED_Y", 10**6, None, True),
        ("failed", 301, 300, False),
    ]
    poll_rows = polls(
        *(("e", str(i), NOW - age, status) for i, (status, age, *_) in enumerate(cases))
    )
    expected = [
        (str(i), status or "UNKNOWN", at(NOW - age), *rest)
        for i, (status, age, *rest) in enumerate(cases)
    ]
    assert_same_rows(
        answer(loading.status_cache_fresh, status_polls=poll_rows), expected
    )


def test_progress_is_truncated_and_zero_timestamp_is_valid(answer):
    jobs = writes(
        {
            "source_uri": "a",
            "status": "running",
            "total_records": 100,
            "loaded_records": 29,
            "started_at": NOW - 40,
        },
        {"source_uri": "b", "status": QUEUED, "total_records": 0, "loaded_records": 5},
        {
            "source_uri": "c",
            "status": RUNNING,
            "total_records": 2,
            "loaded_records": 3,
            "started_at": 0,
        },
        {"source_uri": "d", "status": "queued", "failed_at": NOW - 99},
        {"source_uri": "e", "status": "submitted"},
    )
    expected = [
        ("a", "running", 28, 40),
        ("b", QUEUED, 0, 100),
        ("c", RUNNING, 150, NOW),
        ("d", "queued", 0, 1),
    ]
    expected = [(f"{source}|default", "load", *rest) for source, *rest in expected]
    assert_same_rows(answer(ledger.active_job_progress, ledger_writes=jobs), expected)


def test_classifies_pins_by_revision_order(answer):
    refs = ["lib#old", "lib#tied", "lib#new", "lib#ne", "lib", "lib#", "ghost#new"]
    pins = [f"https://code.example/org/{ref}" for ref in refs] + ["junk"]
    history = [
        ("lib", "tied", 2, None),
        ("lib", "new", 2, []),
        ("lib", "old", 1, pins),
        ("app", "r", 1, pins),
    ]
    revisions = [
        {
            "revision_id": revision_id,
            "dataset": dataset,
            "rev": rev,
            "committed_at": at(epoch_seconds),
            "pins": revision_pins,
        }
        for revision_id, (dataset, rev, epoch_seconds, revision_pins) in enumerate(
            history
        )
    ]
    expected = [
        ("app", "lib", "old", "behind", 2),
        ("app", "lib", "tied", "behind", 1),
        ("app", "lib", "new", "current", 0),
        ("app", "lib", "ne", "floating", None),
        ("app", "lib", "main", "floating", None),
        ("app", "ghost", "new", "unknown_dataset", None),
    ]
    assert_same_rows(
        answer(catalog.outdated_pins, dataset_revisions=revisions), expected
    )


def test_only_retries_after_success_are_redundant(answer):
    events = [
        ("a", "1", "running"),
        ("a", "2", "completed"),
        ("a", "3", "completed"),
        ("a", "4", "queued"),
    ]
    events += [
        ("a", "1", "failed"),
        ("b", "5", "failed"),
        ("b", "5", "completed"),
        ("c", "6", "failed"),
    ]
    jobs = writes(
        *(
            {"source_uri": source, "load_id": load_id, "status": status}
            for source, load_id, status in events
        ),
        {"source_uri": "c", "load_id": "7", "status": "completed"},
        {"source_uri": "b", "load_id": "8", "status": "failed", "removed": True},
    )
    expected = [("a|default", 4, 1, 2, "queued"), ("c|default", 2, 1, 0, "completed")]
    assert_same_rows(
        answer(ledger.load_retry_history, ledger_writes=jobs * 2), expected
    )
