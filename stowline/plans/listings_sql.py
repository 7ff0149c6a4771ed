"""DuckDB queries for :mod:`stowline.plans.listings`."""

_ENTRIES_CTES = """
documents AS (SELECT dir_hash, CASE WHEN json_valid(listing_json) THEN listing_json END AS doc FROM dir_listings),
readable AS (
    SELECT dir_hash,
        CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') ELSE json_extract(doc, '$.files[*]') END
        AS items
    FROM documents WHERE json_type(doc) = 'ARRAY' OR json_type(doc, '$.files') = 'ARRAY'
),
elements AS (SELECT dir_hash, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM readable),
entries AS (
    SELECT dir_hash, (row_number() OVER (PARTITION BY dir_hash ORDER BY place) - 1)::INT AS entry_no,
        CASE WHEN json_type(item, '$.relpath') = 'VARCHAR' THEN item ->> '$.relpath' END AS relpath,
        CASE WHEN json_type(item, '$.md5') = 'VARCHAR' THEN item ->> '$.md5' END AS file_md5,
        coalesce(CASE WHEN json_type(item, '$.size') IN ('BIGINT', 'UBIGINT')
                      THEN try_cast(item ->> '$.size' AS BIGINT) END, 0) AS size_bytes
    FROM elements WHERE json_type(item) = 'OBJECT'
)"""

LISTING_ENTRIES = f"WITH {_ENTRIES_CTES} SELECT * FROM entries"

LISTING_STATS = f"""
WITH {_ENTRIES_CTES}
SELECT dir_hash, count(entry_no) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_size
FROM readable LEFT JOIN entries USING (dir_hash) GROUP BY dir_hash
"""

LISTING_RDF_FILES = rf"""
WITH {_ENTRIES_CTES} SELECT * FROM entries WHERE regexp_matches(lower(relpath), '\.(hdt|nt|ttl|rdf|owl)$')
"""

LISTING_FILE_LOOKUP = f"""
WITH {_ENTRIES_CTES}
SELECT dir_hash, entry_no, file_md5, size_bytes FROM entries WHERE relpath = 'README.txt'
QUALIFY row_number() OVER (PARTITION BY dir_hash ORDER BY entry_no) = 1
"""

LISTING_LINKS = f"""
WITH {_ENTRIES_CTES}
SELECT dir_hash, relpath, file_md5 AS entry_hash,
    CASE WHEN file_md5 IN (SELECT dir_hash FROM readable) THEN 'readable'
         WHEN file_md5 IN (SELECT dir_hash FROM dir_listings) THEN 'unreadable' ELSE 'absent' END AS target_state
FROM entries WHERE ends_with(file_md5, '.dir')
"""
