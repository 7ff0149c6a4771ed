"""DuckDB statements for :mod:`stowline.plans.versioning`."""

_TREES = """
objects AS (SELECT *, to_json([checksum, size_bytes::VARCHAR])::VARCHAR AS content FROM repo_objects),
trees AS (SELECT * FROM repo_branches JOIN objects USING (commit_id)),
pairs AS (
    SELECT b.repo, b.branch_name, b.commit_id AS source_id, m.commit_id AS destination_id
    FROM repo_branches b JOIN repo_branches m ON m.repo = b.repo AND m.branch_name = 'main' AND b.branch_name <> 'main'
)"""

_PENDING = f"""{_TREES},
pending AS (
    SELECT *, to_json([checksum, size_bytes::VARCHAR])::VARCHAR AS content
    FROM branch_changes SEMI JOIN repo_branches USING (repo, branch_name)
    QUALIFY row_number() OVER (PARTITION BY repo, branch_name, object_path ORDER BY change_id DESC) = 1
)"""

_HISTORIES = """
histories AS (
    SELECT b.repo, branch_name, c.commit_id, parents, created_at, committer, message
    FROM repo_branches b JOIN repo_commits c USING (repo, commit_id)
    UNION
    SELECT h.repo, branch_name, c.commit_id, c.parents, c.created_at, c.committer, c.message
    FROM histories h JOIN repo_commits c ON c.repo = h.repo AND list_contains(h.parents, c.commit_id)
)"""

_BASES = f"""{_TREES}, {_HISTORIES},
common AS (
    SELECT * FROM histories SEMI JOIN (FROM histories WHERE branch_name = 'main') USING (repo, commit_id)
),
tips AS (
    SELECT * FROM common c WHERE NOT EXISTS (
        FROM common child
        WHERE child.repo = c.repo AND child.branch_name = c.branch_name AND list_contains(child.parents, c.commit_id)
    )
),
bases AS (
    SELECT repo, branch_name, commit_id AS base_id FROM tips
    QUALIFY row_number() OVER (PARTITION BY repo, branch_name ORDER BY created_at DESC, commit_id DESC) = 1
)"""

_THREE_WAY = f"""{_BASES},
paths AS (
    SELECT DISTINCT repo, branch_name, base_id, source_id, destination_id, object_path
    FROM (
        SELECT *, unnest([base_id, source_id, destination_id]) AS commit_id
        FROM pairs JOIN bases USING (repo, branch_name)
    ) JOIN objects USING (commit_id)
),
compared AS (
    SELECT repo, branch_name, p.object_path, b, s, d,
        s.content IS DISTINCT FROM b.content AND s.content IS DISTINCT FROM d.content AS takes_source,
        takes_source AND d.content IS DISTINCT FROM b.content AS is_conflict
    FROM paths p
    LEFT JOIN objects b ON b.commit_id = base_id AND b.object_path = p.object_path
    LEFT JOIN objects s ON s.commit_id = source_id AND s.object_path = p.object_path
    LEFT JOIN objects d ON d.commit_id = destination_id AND d.object_path = p.object_path
)"""

BRANCH_COMMIT = f"""
WITH {_PENDING}
SELECT repo, branch_name, object_path, checksum, size_bytes, 'unchanged' AS change_kind
FROM trees SEMI JOIN pending USING (repo, branch_name) ANTI JOIN pending p USING (repo, branch_name, object_path)
UNION ALL
SELECT repo, branch_name, object_path, p.checksum, p.size_bytes,
    CASE WHEN t.content IS NULL THEN 'added' WHEN t.content = p.content THEN 'unchanged' ELSE 'changed' END
FROM pending p LEFT JOIN trees t USING (repo, branch_name, object_path) WHERE NOT deleted
"""

BRANCH_PENDING_DIFF = f"""
WITH {_PENDING}
SELECT repo, branch_name, object_path,
    CASE WHEN deleted THEN 'removed' WHEN t.content IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    t.size_bytes AS old_size, CASE WHEN NOT deleted THEN p.size_bytes END AS new_size
FROM pending p LEFT JOIN trees t USING (repo, branch_name, object_path)
WHERE t.content IS DISTINCT FROM CASE WHEN NOT deleted THEN p.content END
"""

BRANCH_MERGE = f"""
WITH RECURSIVE {_THREE_WAY},
decided AS (SELECT *, CASE WHEN takes_source THEN s ELSE d END AS taken FROM compared)
SELECT repo, branch_name, object_path, taken.checksum, taken.size_bytes,
    CASE WHEN takes_source THEN 'source' ELSE 'destination' END AS taken_from, is_conflict
FROM decided WHERE taken.content IS NOT NULL
"""

MERGE_CONFLICTS = f"""
WITH RECURSIVE {_THREE_WAY}
SELECT repo, branch_name, object_path,
    CASE WHEN b.content IS NULL THEN 'both_added' WHEN s.content IS NULL THEN 'source_deleted'
         WHEN d.content IS NULL THEN 'destination_deleted' ELSE 'both_changed' END AS conflict_kind,
    s.checksum AS source_checksum, d.checksum AS destination_checksum
FROM compared WHERE is_conflict
"""

MERGE_BASE = f"""
WITH RECURSIVE {_BASES},
counted AS (
    SELECT repo, branch_name,
        (SELECT count(*) FROM histories h WHERE h.repo = p.repo AND h.branch_name = p.branch_name) AS own,
        (SELECT count(*) FROM histories h WHERE h.repo = p.repo AND h.branch_name = 'main') AS on_main,
        (SELECT count(*) FROM common c WHERE c.repo = p.repo AND c.branch_name = p.branch_name) AS on_both
    FROM pairs p
)
SELECT repo, branch_name, base_id AS base_commit_id, own - on_both AS ahead, on_main - on_both AS behind
FROM counted LEFT JOIN bases USING (repo, branch_name)
"""

BUCKET_IMPORT = f"""
WITH {_TREES},
imports AS (
    SELECT DISTINCT repo, 'imported/' || substr(object_key, length(repo) + 10) AS object_path, checksum, size_bytes,
        's3://vault.example/' || object_key AS physical_address, true AS imported
    FROM repo_branches JOIN bucket_objects ON starts_with(object_key, 'exports/' || repo || '/')
    WHERE branch_name = 'main' AND bucket_name = 'vault.example' AND object_key NOT LIKE '%/'
)
SELECT * FROM imports
UNION ALL
SELECT repo, object_path, checksum, size_bytes, physical_address, false FROM trees
WHERE branch_name = 'main' AND object_path NOT LIKE 'imported/%' AND repo IN (SELECT repo FROM imports)
"""

TREE_FOLDER_MOVE = f"""
WITH {_TREES}
SELECT repo, branch_name, object_path AS old_path, 'data/' || substr(object_path, 10) AS new_path, physical_address,
    EXISTS (FROM objects o WHERE o.commit_id = t.commit_id AND o.object_path = 'data/' || substr(t.object_path, 10))
    AS overwrites
FROM trees t WHERE object_path LIKE 'data-old/%'
"""

SNAPSHOT_DIFF = f"""
WITH {_TREES}
SELECT repo, branch_name, object_path,
    CASE WHEN l.content IS NULL THEN 'added' WHEN r.content IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    l.size_bytes AS left_size, r.size_bytes AS right_size
FROM (FROM pairs JOIN objects ON commit_id = destination_id) l
FULL JOIN (FROM pairs JOIN objects ON commit_id = source_id) r USING (repo, branch_name, object_path)
WHERE l.content IS DISTINCT FROM r.content
"""

COMMIT_LOG = f"""
WITH RECURSIVE {_HISTORIES}
SELECT repo, branch_name,
    row_number() OVER (PARTITION BY repo, branch_name ORDER BY created_at DESC, commit_id DESC) AS log_no,
    commit_id, created_at, committer, message
FROM histories
"""

COMMIT_CHANGE_STATS = f"""
WITH {_TREES},
inherited AS (
    SELECT c.commit_id, object_path, content, size_bytes FROM repo_commits c JOIN objects o ON o.commit_id = parents[1]
),
compared AS (
    SELECT commit_id, n.content AS new_content, o.content AS old_content,
        coalesce(n.size_bytes, 0) - coalesce(o.size_bytes, 0) AS growth
    FROM objects n FULL JOIN inherited o USING (commit_id, object_path)
)
SELECT commit_id, repo, count(new_content) FILTER (old_content IS NULL) AS added_count,
    count(old_content) FILTER (new_content IS NULL) AS removed_count,
    count(*) FILTER (old_content <> new_content) AS changed_count, coalesce(sum(growth), 0)::BIGINT AS size_delta
FROM repo_commits LEFT JOIN compared USING (commit_id) GROUP BY ALL
"""

RECLAIMABLE_ADDRESSES = f"""
WITH RECURSIVE {_HISTORIES}
SELECT physical_address, max(size_bytes) AS size_bytes, count(DISTINCT commit_id) AS commit_count FROM repo_objects
WHERE physical_address NOT IN (SELECT physical_address FROM repo_objects SEMI JOIN histories USING (commit_id))
GROUP BY physical_address
"""

TREE_LEVEL_LISTING = f"""
WITH {_TREES}
SELECT repo, branch_name, regexp_extract(object_path, '^data/[^/]*/?') AS entry_path,
    CASE WHEN object_path LIKE 'data/%/%' THEN 'common_prefix' ELSE 'object' END AS entry_kind,
    count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes
FROM trees WHERE object_path LIKE 'data/%' GROUP BY ALL
"""

OBJECT_PAGE = f"""
WITH {_TREES}
SELECT repo, branch_name, (row_number() OVER (PARTITION BY repo, branch_name ORDER BY object_path))::INT AS item_no,
    object_path, size_bytes, count(*) OVER (PARTITION BY repo, branch_name) > 20 AS has_more
FROM trees WHERE object_path LIKE 'data/%' AND object_path > 'data/index.json' QUALIFY item_no <= 20
"""

BRANCH_PAGE = """
SELECT repo, (row_number() OVER (PARTITION BY repo ORDER BY branch_name))::INT AS item_no, branch_name, commit_id,
    count(*) OVER (PARTITION BY repo) > 5 AS has_more
FROM repo_branches QUALIFY item_no <= 5
"""

FILE_TYPE_DETECT = r"""
WITH named AS (
    SELECT DISTINCT object_path, regexp_extract(lower(object_path), '\.(tar\.(?:gz|bz2|xz)|[^.]*)$', 1) AS outer_end,
        regexp_extract(regexp_replace(lower(object_path), '\.(gz|bz2|xz)$', ''), '\.([^.]*)$', 1) AS inner_end
    FROM repo_objects
)
SELECT object_path,
    CASE WHEN inner_end = 'nt' THEN 'N-Triples' WHEN inner_end = 'ttl' THEN 'Turtle'
         WHEN inner_end IN ('rdf', 'owl') THEN 'RDF/XML' WHEN inner_end = 'nq' THEN 'N-Quads'
         WHEN inner_end = 'trig' THEN 'TriG' WHEN inner_end = 'jsonld' THEN 'JSON-LD'
         WHEN inner_end IN ('csv', 'tsv', 'json', 'xml') THEN upper(inner_end) WHEN inner_end = 'txt' THEN 'Text'
         WHEN outer_end IN ('hdt', 'zip', 'tar', 'tar.gz', 'tar.bz2', 'tar.xz', '7z') THEN upper(outer_end)
         WHEN outer_end = 'parquet' THEN 'Parquet' WHEN outer_end IN ('db', 'sqlite', 'sqlite3') THEN 'SQLite'
         WHEN outer_end = 'bin' THEN 'Binary' WHEN outer_end = 'dat' THEN 'Data' ELSE 'Other' END AS file_type
FROM named
"""

PATH_PARTS = r"""
SELECT object_path, regexp_extract_all(object_path, '[^/]+') AS segments,
    trim(regexp_replace(object_path, '/+', '/', 'g'), '/') AS clean_path, segments[-1] AS base_name,
    regexp_replace(clean_path, '/?[^/]*$', '') AS dir_name,
    nullif(regexp_extract(base_name, '\.([^.]*)$', 1), '') AS file_extension
FROM (SELECT DISTINCT object_path FROM repo_objects)
"""

REPOSITORY_LISTING = """
SELECT repo, row_number() OVER (ORDER BY repo) AS repo_no, coalesce(branch_count, 0) AS branch_count,
    coalesce(commit_count, 0) AS commit_count, created_at, head AS main_commit_id,
    if(head IS NULL, NULL, coalesce(objects, 0)) AS object_count,
    if(head IS NULL, NULL, coalesce(bytes, 0))::BIGINT AS total_bytes
FROM (SELECT repo, count(*) AS branch_count, max(commit_id) FILTER (branch_name = 'main') AS head
      FROM repo_branches GROUP BY ALL)
FULL JOIN (SELECT repo, count(*) AS commit_count, min(created_at) AS created_at FROM repo_commits GROUP BY ALL)
    USING (repo)
LEFT JOIN (SELECT commit_id AS head, count(*) AS objects, sum(size_bytes) AS bytes FROM repo_objects GROUP BY ALL)
    USING (head)
"""

MERGE_PREVIEW = f"""
WITH RECURSIVE {_THREE_WAY}
SELECT repo, branch_name,
    count(*) FILTER (takes_source AND NOT is_conflict AND d.content IS NULL) AS added_count,
    count(*) FILTER (takes_source AND NOT is_conflict AND s.content IS NULL) AS removed_count,
    count(*) FILTER (takes_source AND NOT is_conflict AND s.content <> d.content) AS changed_count,
    count(*) FILTER (is_conflict) AS conflict_count
FROM pairs JOIN bases USING (repo, branch_name) LEFT JOIN compared USING (repo, branch_name) GROUP BY ALL
"""

REPOSITORY_CREATE = """
WITH requests AS (
    SELECT DISTINCT dataset AS repo, 's3://lake.example/' || dataset AS namespace,
        CASE WHEN dataset IN ('', '0') THEN 'rejected'
             WHEN dataset IN (SELECT repo FROM repo_branches UNION SELECT repo FROM repo_commits) THEN 'exists'
             ELSE 'created' END AS outcome
    FROM dataset_revisions
)
SELECT repo, outcome, namespace AS storage_namespace, 'main' AS default_branch,
    sha1(to_json({repo: repo, branch_name: 'main', parents: []::VARCHAR[], inputs: [namespace, '0']})) AS head_commit_id
FROM requests WHERE outcome = 'created'
UNION ALL SELECT repo, outcome, NULL, NULL, NULL FROM requests WHERE outcome <> 'created'
"""

REPOSITORY_DELETE = """
WITH owned AS (
    SELECT repo, commit_id, created_at FROM repo_commits UNION ALL SELECT repo, commit_id, NULL FROM repo_branches
),
fates AS (SELECT repo, coalesce(epoch(max(created_at)) < 1750118400, false) AS deleted FROM owned GROUP BY repo),
lost_trees AS (SELECT commit_id FROM owned JOIN fates USING (repo) GROUP BY commit_id HAVING bool_and(deleted)),
lost AS (
    FROM (SELECT DISTINCT repo, commit_id FROM owned) JOIN lost_trees USING (commit_id)
    JOIN repo_objects USING (commit_id)
),
freed AS (
    SELECT repo, max(size_bytes) AS size_bytes
    FROM lost ANTI JOIN (FROM repo_objects ANTI JOIN lost_trees USING (commit_id)) USING (physical_address)
    GROUP BY repo, physical_address
)
SELECT repo, deleted,
    (SELECT count(*) FROM repo_branches t WHERE f.deleted AND t.repo = f.repo) AS branch_count,
    (SELECT count(*) FROM repo_commits t WHERE f.deleted AND t.repo = f.repo) AS commit_count,
    (SELECT count(DISTINCT change_id) FROM branch_changes t WHERE f.deleted AND t.repo = f.repo) AS change_count,
    (SELECT count(*) FROM lost t WHERE t.repo = f.repo) AS object_count,
    (SELECT count(*) FROM freed t WHERE t.repo = f.repo) AS freed_count,
    (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM freed t WHERE t.repo = f.repo) AS freed_bytes
FROM fates f
"""

MERGE_EDITS = f"""
WITH whole_trees AS ({BRANCH_MERGE}),
former_paths AS (
    SELECT b.repo, b.branch_name, object_path
    FROM ({MERGE_BASE}) b
    JOIN repo_branches m ON m.repo = b.repo AND m.branch_name = 'main'
    JOIN repo_objects o ON o.commit_id = m.commit_id
    WHERE base_commit_id IS NOT NULL
)
SELECT repo, branch_name, object_path, false AS deleted, checksum, size_bytes
FROM whole_trees WHERE taken_from = 'source'
UNION ALL
SELECT *, true, NULL, NULL FROM (FROM former_paths EXCEPT SELECT repo, branch_name, object_path FROM whole_trees)
"""
