"""DuckDB statements for the final states of :mod:`stowline.plans.streams`."""

from stowline.plans.inputs_sql import LEDGER_CTES, REPORTS_CTES, STATEMENTS_CTES

STATUS_STREAM_LATEST = f"""
WITH {REPORTS_CTES}
SELECT load_id, last(job_status ORDER BY polled_at, poll_id) AS status,
    min(polled_at) FILTER (job_status = 'running') AS started_at,
    min(polled_at) FILTER (job_status = 'completed') AS completed_at,
    min(polled_at) FILTER (job_status = 'failed') AS failed_at,
    last(total_records ORDER BY polled_at, poll_id) FILTER (total_records IS NOT NULL) AS total_records,
    last(loaded_records ORDER BY polled_at, poll_id) FILTER (loaded_records IS NOT NULL) AS loaded_records
FROM reports GROUP BY load_id
"""

STATUS_STREAM_CHANGES = f"""
WITH {REPORTS_CTES},
steps AS (
    SELECT *, lag(job_status, 1, 'submitted') OVER (PARTITION BY load_id ORDER BY polled_at, poll_id) AS old_status
    FROM reports
)
SELECT load_id, row_number() OVER (PARTITION BY load_id ORDER BY polled_at, poll_id) AS change_no, poll_id,
    polled_at AS changed_at, old_status, job_status AS new_status
FROM steps WHERE old_status <> job_status
"""

NTRIPLES_STREAM_INGEST = f"""
WITH {STATEMENTS_CTES}
SELECT file_id, count(subj) AS statement_count, count(DISTINCT (subj, pred, obj)) FILTER (is_valid) AS triple_count,
    count(graph_term) AS named_count, count(*) FILTER (NOT is_valid) AS bad_count
FROM (SELECT DISTINCT * FROM scanned) GROUP BY file_id
"""

CANDIDATE_STREAM_DEDUP = f"""
WITH {LEDGER_CTES},
requests AS (SELECT *, source_uri || '|' || coalesce(graph_uri, 'default') AS job_key FROM load_candidates)
SELECT job_key, candidate_id, file_path, requested_at, count(*) OVER (PARTITION BY job_key) AS request_count
FROM requests WHERE job_key NOT IN (SELECT job_key FROM ledger WHERE status = 'completed')
QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY requested_at, candidate_id) = 1
"""
