"""DuckDB reference queries for :mod:`stowline.plans.catalog`."""

_PINS_CTES = r"""
listed AS (
    SELECT revision_id, unnest(pins) AS pin, (generate_subscripts(pins, 1) - 1)::INT AS pin_no FROM dataset_revisions
),
split_pins AS (
    SELECT *, regexp_extract(pin, '(?s)^https://code\.example/([^/]+)/([^#]+)(?:#(.*))?$', ['org', 'name', 'rev']) AS m
    FROM listed
),
parsed_pins AS (
    SELECT revision_id, pin_no, pin, coalesce(m.org <> '', false) AS is_valid, nullif(m.org, '') AS pin_org,
        nullif(m.name, '') AS pin_name, CASE WHEN is_valid THEN coalesce(nullif(m.rev, ''), 'main') END AS pin_rev
    FROM split_pins
),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY committed_at DESC, revision_id DESC) - 1 AS age
    FROM dataset_revisions
),
latest AS (SELECT * FROM aged WHERE age = 0),
current_pins AS (
    SELECT DISTINCT dataset, pin_name, pin_rev FROM latest JOIN parsed_pins USING (revision_id) WHERE is_valid
)"""

DATASET_REF_PARSE = f"WITH {_PINS_CTES} SELECT * EXCLUDE (pin) FROM parsed_pins"

SOURCE_SETUP = f"""
WITH {_PINS_CTES},
asked AS (SELECT revision_id, unnest(wanted) AS source_name FROM dataset_revisions),
sources AS (
    SELECT DISTINCT a.revision_id, source_name, coalesce(p.pin, l.dataset_ref) AS source_ref,
        CASE WHEN p.pin IS NOT NULL THEN 'pinned' WHEN l.dataset IS NOT NULL THEN 'catalog' ELSE 'unknown' END AS origin
    FROM asked a
    LEFT JOIN parsed_pins p ON p.revision_id = a.revision_id AND p.pin_name = source_name
    LEFT JOIN latest l ON l.dataset = source_name
    WHERE source_name IS NOT NULL
)
SELECT revision_id,
    (row_number() OVER (PARTITION BY revision_id ORDER BY source_ref NULLS LAST, source_name))::INT AS source_no,
    source_name, source_ref, origin
FROM sources
"""

OUTDATED_PINS = f"""
WITH {_PINS_CTES},
lags AS (
    SELECT *, (SELECT min(age) FROM aged a WHERE a.dataset = pin_name AND a.rev = pin_rev) AS revisions_behind
    FROM current_pins
)
SELECT dataset, pin_name, pin_rev,
    CASE WHEN pin_name NOT IN (SELECT dataset FROM latest) THEN 'unknown_dataset'
         WHEN revisions_behind IS NULL THEN 'floating' WHEN revisions_behind = 0 THEN 'current' ELSE 'behind' END
    AS pin_state,
    revisions_behind
FROM lags
"""

DATASET_DEPENDENCY_CLOSURE = f"""
WITH RECURSIVE {_PINS_CTES},
walks AS (
    SELECT dataset, pin_name AS needed_dataset, [pin_name] AS seen FROM current_pins
    UNION
    SELECT w.dataset, p.pin_name, list_append(seen, p.pin_name)
    FROM walks w JOIN current_pins p ON p.dataset = w.needed_dataset WHERE NOT list_contains(seen, p.pin_name)
)
SELECT dataset, needed_dataset, min(len(seen))::INT AS distance,
    needed_dataset IN (SELECT dataset FROM latest) AS in_catalog
FROM walks GROUP BY dataset, needed_dataset
"""

REPO_URL_PARSE = r"""
WITH forms AS (
    SELECT revision_id,
        regexp_extract(repo_url, '(?s)^https?://code\.example/([^/]+)/([^/]+)(?:/(.*))?$', ['o', 'r', 'rest']) AS web,
        regexp_extract(repo_url, '^(?:git@code\.example:|git://code\.example/)([^/]+)/([^/]+)$', ['o', 'r']) AS git
    FROM dataset_revisions
),
parts AS (
    SELECT revision_id, coalesce(nullif(web.o, ''), nullif(git.o, '')) AS repo_owner,
        regexp_replace(coalesce(nullif(web.r, ''), nullif(git.r, '')), '(?s)^(.+)\.git$', '\1') AS repo_name,
        coalesce(nullif(regexp_extract(web.rest, '^(?:tree|blob)/([^/]+)', 1), ''),
                 nullif(regexp_extract(web.rest, '^commit/([0-9a-f]+)$', 1), ''),
                 nullif(regexp_extract(web.rest, '(?s)^(?:releases/tag|tags)/(.+)$', 1), '')) AS url_ref,
        CASE WHEN regexp_matches(web.rest, '^(tree|blob)/[^/]+/')
             THEN regexp_replace(web.rest, '^(tree|blob)/[^/]+/', '') END AS url_path,
        repo_owner || '/' || repo_name AS slug
    FROM forms
)
SELECT revision_id, repo_owner IS NOT NULL AS is_valid, repo_owner, repo_name, url_ref, url_path,
    'https://code.example/' || slug || '.git' AS clone_url,
    'https://code.example/' || slug || coalesce('/tree/' || url_ref, '') || coalesce('/' || nullif(url_path, ''), '')
    AS web_url,
    'https://api.code.example/repos/' || slug AS api_url,
    'https://raw.code.example/' || slug || '/' || url_ref || '/' || nullif(url_path, '') AS raw_url
FROM parts
"""
