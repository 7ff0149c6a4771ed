"""Tests that streaming results match batch results regardless of arrival order, failures and replays."""

import json
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, md5, timestamp_seconds

from stowline.plans import site, streams_sql
from stowline.plans.inputs import read_ledger_jobs
from stowline.sources.tables import (
    DATASET_REVISIONS,
    LOAD_CANDIDATES,
    RDF_LINES,
    STATUS_POLLS,
)
from stowline.storage.saved_tables import PARTS_PER_TIER, SavedTables
from stowline.streaming import load_status, output_catalog, statement_ingest, work_list
from stowline.streaming.runner import start_stream
from tests.brute_force import BruteForce
from tests.support import arrow_table, assert_same_rows, create_df, read_rows, run_sql


@pytest.fixture
def rough_run(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a shuffled table as three files, injecting one failure before a commit and one after a commit."""

    def run(table, batch_handler) -> SavedTables:
        source_dir = tmp_path / "arrivals"
        state_dir = str(tmp_path / "state")
        source_dir.mkdir()
        rows = read_rows(odd_dir, table)
        Random(0).shuffle(rows)
        for i in range(3):
            pq.write_table(
                arrow_table(table.schema, rows[i::3]), source_dir / f"{i}.parquet"
            )
        outcomes = iter(["commit", "stop", "commit and stop", "commit"])
        original_commit = SavedTables.commit

        def flaky_commit(store, **metadata):
            outcome = next(outcomes)
            if "commit" in outcome:
                original_commit(store, **metadata)
            if "stop" in outcome:
                raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(SavedTables, "commit", flaky_commit)
        start_query = partial(
            start_stream,
            spark,
            table,
            str(source_dir),
            state_dir,
            batch_handler,
            files_per_batch=1,
        )
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query().awaitTermination()
        start_query().awaitTermination()
        assert SavedTables(spark, state_dir).version == 3
        return SavedTables(spark, state_dir)

    return run


def test_load_states_match_batch(rough_run, odd_dir):
    store = rough_run(STATUS_POLLS, load_status.update_states)
    assert_same_rows(
        load_status.read_states(store),
        run_sql(odd_dir, streams_sql.STATUS_STREAM_LATEST),
    )


def test_status_changes_match_batch(rough_run, odd_dir):
    store = rough_run(STATUS_POLLS, load_status.update_changes)
    assert_same_rows(
        load_status.read_changes(store),
        run_sql(odd_dir, streams_sql.STATUS_STREAM_CHANGES),
    )


def test_statement_ingest_matches_batch(rough_run, odd_dir):
    store = rough_run(
        RDF_LINES, partial(statement_ingest.ingest_lines, base_iri=site.BASE_IRI)
    )
    assert_same_rows(
        statement_ingest.summarize_files(store),
        run_sql(odd_dir, streams_sql.NTRIPLES_STREAM_INGEST),
    )


def test_work_list_matches_batch(spark, rough_run, odd_dir):
    store = rough_run(
        LOAD_CANDIDATES,
        partial(
            work_list.update_work_list, jobs=read_ledger_jobs(spark, odd_dir, "status")
        ),
    )
    assert_same_rows(
        work_list.read_work_list(store),
        run_sql(odd_dir, streams_sql.CANDIDATE_STREAM_DEDUP),
    )


def test_output_catalog_matches_batch(rough_run, odd_dir):
    store = rough_run(DATASET_REVISIONS, output_catalog.update_catalog)
    reference = BruteForce(odd_dir)
    assert_same_rows(
        output_catalog.read_catalog(store), reference.revision_stream_catalog()
    )
    unreadable = [
        error[:1]
        for error in reference.manifest_errors()
        if error[-1] == "unreadable_lock"
    ]
    assert_same_rows(store.read("unreadable_locks", "revision_id bigint"), unreadable)


def test_parts_are_compacted_across_micro_batches(spark, odd_dir, tmp_path):
    store = SavedTables(spark, tmp_path)
    num_batches = PARTS_PER_TIER + 2
    polls = read_rows(odd_dir, STATUS_POLLS)
    lines = read_rows(odd_dir, RDF_LINES)
    for i in range(num_batches):
        load_status.update_changes(
            store, create_df(spark, STATUS_POLLS, polls[i::num_batches])
        )
        statement_ingest.ingest_lines(
            store,
            create_df(spark, RDF_LINES, lines[i::num_batches]),
            base_iri=site.BASE_IRI,
        )
        store.commit()
    assert [
        store.part_count(name) for name in ("statuses", "status_changes", "statements")
    ] == [2, 2, 2]
    assert_same_rows(
        load_status.read_changes(store),
        run_sql(odd_dir, streams_sql.STATUS_STREAM_CHANGES),
    )
    assert_same_rows(
        statement_ingest.summarize_files(store),
        run_sql(odd_dir, streams_sql.NTRIPLES_STREAM_INGEST),
    )


def generate_polls(spark, load_range: range, epoch_seconds: int, status: str):
    return spark.range(load_range.start, load_range.stop).select(
        (col("id") * 100 + epoch_seconds).alias("poll_id"),
        md5(col("id").cast("string")).alias("load_id"),
        timestamp_seconds(lit(epoch_seconds)).alias("polled_at"),
        lit(json.dumps({"payload": {"overallStatus": {"status": status}}})).alias(
            "response_json"
        ),
    )


def test_late_poll_is_applied_with_similar_scan_size_at_10x_history(
    spark, tmp_path, monkeypatch
):
    scanned_bytes = []
    original_read = SavedTables.read
    for num_loads in (4000, 40_000):
        store, scans = SavedTables(spark, tmp_path / str(num_loads)), []
        update = partial(load_status.update_changes, store, bucket_bytes=100_000)
        update(generate_polls(spark, range(num_loads), 20, "LOAD_COMPLETED"))
        store.commit()
        with monkeypatch.context() as patch:
            patch.setattr(
                SavedTables,
                "read",
                lambda *args, scans=scans: scans.append(original_read(*args))
                or scans[-1],
            )
            update(generate_polls(spark, range(1), 10, "LOAD_IN_PROGRESS"))
        files = {
            file.removeprefix("file://") for scan in scans for file in scan.inputFiles()
        }
        scanned_bytes.append(sum(Path(file).stat().st_size for file in files))
        transitions_df = (
            load_status.read_changes(store)
            .groupBy("change_no", "old_status", "new_status")
            .count()
        )
        expected = [(1, "submitted", "running", 1), (2, "running", "completed", 1)]
        assert_same_rows(
            transitions_df, [*expected, (1, "submitted", "completed", num_loads - 1)]
        )
    assert scanned_bytes[1] < 1.5 * scanned_bytes[0]
