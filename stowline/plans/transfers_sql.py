"""DuckDB statements for :mod:`stowline.plans.transfers`."""

_SOURCE_DESTINATION_CTES = """
objects AS (SELECT DISTINCT * FROM bucket_objects),
sides AS (
    SELECT object_key, s.size_bytes AS source_size, d.size_bytes AS destination_size,
        s.checksum = d.checksum AS same_checksum, s.modified_at,
        abs(epoch_us(s.modified_at) - epoch_us(d.modified_at)) AS micros_apart
    FROM (FROM objects WHERE bucket_name = 'vault.example') s
    FULL JOIN (FROM objects WHERE bucket_name = 'mirror.example') d USING (object_key)
)"""

REMOTE_SYNC = f"""
WITH {_SOURCE_DESTINATION_CTES}
SELECT object_key,
    CASE WHEN object_key LIKE '%.tmp' OR object_key LIKE 'tmp/%' OR object_key LIKE '%/scratch/%' THEN 'excluded'
         WHEN destination_size IS NULL THEN 'copy' WHEN source_size IS NULL THEN 'delete'
         WHEN source_size <> destination_size OR NOT same_checksum THEN 'update' ELSE 'skip' END AS sync_action,
    CASE WHEN sync_action IN ('copy', 'update') THEN source_size ELSE 0 END AS transfer_bytes
FROM sides
"""

REMOTE_COPY = f"""
WITH {_SOURCE_DESTINATION_CTES}
SELECT object_key,
    CASE WHEN destination_size IS NULL THEN 'new' WHEN source_size <> destination_size THEN 'size'
         WHEN micros_apart >= 1000000 THEN 'time' END AS reason,
    source_size AS size_bytes, modified_at
FROM sides WHERE reason IS NOT NULL
"""

TRANSFER_CHECK = f"""
WITH {_SOURCE_DESTINATION_CTES}
SELECT regexp_extract(object_key, '^[^/]*/') AS top_folder,
    CASE WHEN destination_size IS NULL THEN 'missing_on_destination' WHEN source_size IS NULL THEN 'missing_on_source'
         WHEN source_size <> destination_size OR NOT same_checksum THEN 'differ'
         WHEN same_checksum IS NULL THEN 'match_size_only' ELSE 'match' END AS verdict,
    count(*) AS object_count, sum(coalesce(source_size, destination_size))::BIGINT AS total_bytes
FROM sides GROUP BY ALL
"""

TRANSFER_FILTER = r"""
SELECT DISTINCT object_key,
    CASE WHEN object_key LIKE '%.tmp' THEN 1
         WHEN object_key LIKE 'scratch/%' OR object_key LIKE '%/scratch/%' THEN 2
         WHEN object_key LIKE 'files/md5/%' THEN 3
         WHEN object_key LIKE 'exports/%' AND regexp_matches(object_key, '\.(nt|nt\.gz|ttl|hdt)$') THEN 4
         WHEN object_key LIKE 'exports/%' THEN 5 END AS rule_no,
    coalesce(rule_no IN (3, 4), true) AS included
FROM bucket_objects WHERE bucket_name = 'vault.example'
"""

REMOTE_SIZE = """
WITH beginnings AS (
    SELECT bucket_name, size_bytes, left(object_key, unnest(range(length(object_key) + 1))) AS folder
    FROM (SELECT DISTINCT * FROM bucket_objects)
)
SELECT bucket_name, folder, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes
FROM beginnings WHERE folder = '' OR folder LIKE '%/' GROUP BY ALL
"""

REMOTE_TOP_LISTING = """
SELECT bucket_name, regexp_extract(object_key, '^[^/]*/?') AS entry_path,
    CASE WHEN object_key LIKE '%/%' THEN 'common_prefix' ELSE 'object' END AS entry_kind,
    count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM bucket_objects) GROUP BY ALL
"""

# The exact sorted sizes from which object_size_quantiles selects its approximate quantiles.
SORTED_OBJECT_SIZES = """
SELECT bucket_name, regexp_extract(object_key, '^[^/]*/') AS top_folder, list(size_bytes ORDER BY size_bytes) AS sizes
FROM (SELECT DISTINCT * FROM bucket_objects) GROUP BY ALL
"""

REMOTE_MOVE = f"""
WITH {_SOURCE_DESTINATION_CTES},
moves AS (
    SELECT object_key,
        CASE WHEN source_size IS NULL THEN 'untouched' WHEN destination_size IS NULL THEN 'moved'
             WHEN source_size <> destination_size OR micros_apart >= 1000000 THEN 'replaced'
             ELSE 'already_there' END AS move_action,
        if(move_action IN ('moved', 'replaced'), 'vault.example', 'mirror.example') AS bucket_name
    FROM sides
)
SELECT object_key, move_action, move_action <> 'untouched' AS left_source, size_bytes, checksum, modified_at,
    if(bucket_name = 'vault.example', size_bytes, 0) AS transfer_bytes
FROM moves JOIN objects USING (bucket_name, object_key)
"""
