"""DuckDB queries for :mod:`stowline.plans.manifests`. SQL cannot parse lock files or decompress objects."""

CONTENT_OBJECT_SCAN = r"""
SELECT object_key,
    CASE WHEN regexp_full_match(object_key, 'files/md5/[0-9a-f]{2}/[0-9a-f]{30}(\.dir)?')
         THEN replace(substr(object_key, 11), '/', '') END AS key_hash,
    octet_length(content_bytes) AS size_bytes, md5(content_bytes) AS actual_md5,
    left(key_hash, 32) = actual_md5 AS intact
FROM content_blobs
"""
