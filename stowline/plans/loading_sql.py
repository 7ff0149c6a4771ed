"""DuckDB queries for :mod:`stowline.plans.loading`."""

from stowline.plans.inputs_sql import LEDGER_CTES, REPORTS_CTES

_CANDIDATES_CTES = r"""
named AS (
    SELECT *, source_uri || '|' || coalesce(graph_uri, 'default') AS job_key,
        regexp_replace(lower(file_path), '\.(gz|bz2|xz|zip)$', '') AS bare_name,
        regexp_extract(lower(file_path), '\.(gz|bz2)$') AS codec,
        regexp_extract(source_uri, '(?s)^s3://[^/]+/(.+)$', 1) AS source_key
    FROM load_candidates
),
candidates AS (
    SELECT *,
        CASE WHEN bare_name LIKE '%.nq' THEN 'nquads' WHEN bare_name LIKE '%.ttl' THEN 'turtle'
             WHEN regexp_matches(bare_name, '\.(rdf|xml|owl)$') THEN 'rdfxml'
             WHEN bare_name LIKE '%.hdt' THEN 'unsupported' ELSE 'ntriples' END AS rdf_format,
        CASE WHEN codec <> '' AND source_key <> '' AND NOT ends_with(lower(source_key), codec)
             THEN 's3://staging.example/loads/' || trim(regexp_replace(source_key, '/+', '/', 'g'), '/')
                  || regexp_extract(file_path, '(\.[^./]+)?\.[^./]+$') END AS staged_uri
    FROM named
)"""

_DECISIONS_CTES = f"""{LEDGER_CTES}, {_CANDIDATES_CTES},
screened AS (
    SELECT c.*,
        CASE WHEN c.rdf_format = 'unsupported' THEN 'unsupported' WHEN status = 'completed' THEN 'already_loaded'
             WHEN status IN ('submitted', 'queued', 'running', 'LOAD_IN_QUEUE', 'LOAD_IN_PROGRESS') THEN 'in_flight'
        END AS obstacle
    FROM candidates c LEFT JOIN ledger USING (job_key)
),
decisions AS (
    SELECT *, row_number() OVER (PARTITION BY job_key, obstacle ORDER BY requested_at, candidate_id) AS turn,
        coalesce(obstacle, CASE WHEN turn = 1 THEN 'submit' ELSE 'duplicate' END) AS decision
    FROM screened
)"""

BULK_LOAD_SUBMIT = f"""
WITH {_DECISIONS_CTES}
SELECT candidate_id, rdf_format, decision,
    CASE WHEN decision = 'submit' THEN coalesce(staged_uri, source_uri) END AS load_uri,
    '{{"source":' || to_json(load_uri) || ',"format":"' || rdf_format || '","iamRoleArn":"role/bulk-loader",'
        || '"region":"us-east-1","failOnError":"TRUE","parallelism":"MEDIUM","queueRequest":"FALSE"'
        || coalesce(',"parserConfiguration":{{"namedGraphUri":' || to_json(graph_uri) || '}}', '') || '}}'
    AS request_json
FROM decisions
"""

LOAD_FORMAT_DETECT = f"""
WITH {_CANDIDATES_CTES} SELECT candidate_id, rdf_format, rdf_format <> 'unsupported' AS loadable FROM candidates
"""

UNLOADED_CANDIDATES = f"""
WITH {LEDGER_CTES}, {_CANDIDATES_CTES}
SELECT candidate_id, job_key, file_path FROM candidates
WHERE job_key NOT IN (SELECT job_key FROM ledger WHERE status = 'completed')
"""

STAGING_COPY_PLAN = f"""
WITH {_CANDIDATES_CTES}
SELECT source_uri, staged_uri, count(*) AS candidate_count FROM candidates
WHERE staged_uri IS NOT NULL
    AND staged_uri NOT IN (SELECT 's3://' || bucket_name || '/' || object_key FROM bucket_objects)
GROUP BY ALL
"""

ADMIT_LOADS = f"""
WITH {_DECISIONS_CTES}, {REPORTS_CTES},
waiting AS (
    SELECT candidate_id, endpoint,
        row_number() OVER (PARTITION BY endpoint ORDER BY requested_at, candidate_id) AS wait_no,
        (SELECT count(*) FROM current_reports r WHERE r.endpoint = d.endpoint AND status = 'LOAD_IN_QUEUE')
        AS queued_jobs
    FROM decisions d WHERE decision = 'submit'
)
SELECT *, queued_jobs + wait_no <= 30 AS admitted FROM waiting
"""

STATUS_PAYLOAD_FLATTEN = f"""
WITH {REPORTS_CTES}
SELECT poll_id, load_id, status, start_time, total_records, loaded_records, error_details, error_code, error_message
FROM reports
"""

LOADER_STATUS_REPORT = f"""
WITH {REPORTS_CTES}
SELECT load_id, coalesce(status, 'UNKNOWN') AS status, coalesce(total_records, 0) AS total_records,
    coalesce(parsing_errors, 0) AS parsing_errors, coalesce(insert_errors, 0) AS insert_errors,
    coalesce(parsing_errors, 0) + coalesce(insert_errors, 0) AS error_count, coalesce(duplicates, 0) AS duplicates,
    coalesce(time_spent, 0) AS time_spent, start_time AS started, coalesce(full_uri, 'N/A') AS source_uri
FROM current_reports
"""

LOAD_WAIT_OUTCOME = f"""
WITH {REPORTS_CTES},
timed AS (
    SELECT *, row_number() OVER w AS polls_used, epoch_us(polled_at) - epoch_us(first(polled_at) OVER w) AS waited
    FROM polls WINDOW w AS (PARTITION BY load_id ORDER BY polled_at, poll_id)
),
judged AS (
    SELECT *, CASE WHEN NOT is_report THEN 'no_status' WHEN status = 'LOAD_COMPLETED' THEN 'completed'
                   WHEN status = 'LOAD_FAILED' THEN 'failed' WHEN waited > 3600000000 THEN 'timeout'
                   WHEN polls_used = count(*) OVER (PARTITION BY load_id) THEN 'waiting' END AS outcome
    FROM timed
)
SELECT load_id, outcome, polls_used, waited // 1000000 AS waited_seconds FROM judged WHERE outcome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY polls_used) = 1
"""

STATUS_CACHE_FRESH = f"""
WITH {REPORTS_CTES}
SELECT load_id, coalesce(status, 'UNKNOWN') AS status, polled_at AS fetched_at,
    CASE WHEN status = 'LOAD_COMPLETED' OR contains(status, 'FAILED') THEN NULL
         WHEN status IN ('LOAD_IN_PROGRESS', 'LOAD_IN_QUEUE') THEN 60 ELSE 300 END AS ttl_seconds,
    coalesce(epoch_us(polled_at) + ttl_seconds * 1000000 > 1751328000000000, true) AS is_fresh
FROM current_reports
"""

LOADER_QUEUE = f"""
WITH {REPORTS_CTES}
SELECT full_uri AS source_uri, count(*) AS load_count,
    list(struct_pack(load_id, status := coalesce(status, 'UNKNOWN')) ORDER BY load_id) AS loads
FROM current_reports WHERE full_uri <> '' GROUP BY full_uri
"""

QUEUE_LOOKUP = f"""
WITH {_CANDIDATES_CTES}, {REPORTS_CTES}
SELECT candidate_id, coalesce(staged_uri, source_uri) AS load_uri, count(load_id) AS load_count,
    count(*) FILTER (status IN ('LOAD_IN_QUEUE', 'LOAD_IN_PROGRESS')) AS active_count,
    count(*) FILTER (status = 'LOAD_COMPLETED') AS completed_count
FROM candidates LEFT JOIN current_reports ON nullif(full_uri, '') = coalesce(staged_uri, source_uri)
GROUP BY ALL
"""

QUEUE_STATUS = f"""
WITH {REPORTS_CTES}
SELECT endpoint, count(load_id) AS total_jobs, count(*) FILTER (status = 'LOAD_IN_PROGRESS') AS running_jobs,
    count(*) FILTER (status = 'LOAD_IN_QUEUE') AS queued_jobs,
    count(*) FILTER (status = 'LOAD_COMPLETED') AS succeeded_jobs,
    count(*) FILTER (status = 'LOAD_FAILED') AS failed_jobs, queued_jobs >= 60 AS queue_full
FROM (SELECT DISTINCT endpoint FROM status_polls) LEFT JOIN current_reports USING (endpoint) GROUP BY endpoint
"""

LOAD_ID_ATTACH = f"""
WITH {_DECISIONS_CTES}, {REPORTS_CTES},
new_jobs AS (
    SELECT candidate_id, job_key, endpoint, coalesce(staged_uri, source_uri) AS load_uri,
        row_number() OVER (PARTITION BY endpoint, load_uri ORDER BY requested_at, candidate_id) AS place
    FROM decisions WHERE decision = 'submit'
),
unclaimed AS (
    SELECT load_id, job_status, endpoint, full_uri AS load_uri,
        row_number() OVER (PARTITION BY endpoint, full_uri ORDER BY begun, load_id) AS place
    FROM current_reports JOIN (SELECT load_id, min(polled_at) AS begun FROM polls GROUP BY ALL) USING (load_id)
    WHERE full_uri <> '' AND load_id NOT IN (SELECT load_id FROM ledger_writes)
)
SELECT candidate_id, job_key, load_uri, load_id, coalesce(job_status, 'submitted') AS status
FROM new_jobs LEFT JOIN unclaimed USING (endpoint, load_uri, place)
"""

KNOWN_LOADS = f"""
WITH {REPORTS_CTES}
SELECT full_uri AS source_uri, load_id, coalesce(status, 'UNKNOWN') AS status FROM current_reports WHERE full_uri <> ''
"""
