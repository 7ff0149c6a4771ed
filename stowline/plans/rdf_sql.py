"""DuckDB queries for :mod:`stowline.plans.rdf`."""

from stowline.plans.inputs_sql import STATEMENTS_CTES

_DICTIONARY_CTES = f"""{STATEMENTS_CTES},
shared_terms AS (SELECT subj AS term FROM triples INTERSECT SELECT obj FROM triples),
sections AS (
    SELECT 'shared' AS dict_section, term FROM shared_terms
    UNION SELECT 'subject', subj FROM triples WHERE subj NOT IN (FROM shared_terms)
    UNION SELECT 'object', obj FROM triples WHERE obj NOT IN (FROM shared_terms)
    UNION SELECT 'predicate', pred FROM triples
),
terms AS (
    SELECT *, row_number() OVER (PARTITION BY dict_section ORDER BY term)
        + CASE WHEN dict_section IN ('subject', 'object') THEN (SELECT count(*) FROM shared_terms) ELSE 0 END AS term_id
    FROM sections
),
encoded AS (
    SELECT s.term_id AS subj_id, p.term_id AS pred_id, o.term_id AS obj_id, subj, pred, obj,
        count(DISTINCT dump_no) AS store_count
    FROM statements
    JOIN terms s ON s.term = subj AND s.dict_section <> 'predicate'
    JOIN terms p ON p.term = pred AND p.dict_section = 'predicate'
    JOIN terms o ON o.term = obj AND o.dict_section <> 'predicate'
    GROUP BY ALL
)"""

NTRIPLES_SCAN = (
    f"WITH {STATEMENTS_CTES} SELECT DISTINCT * EXCLUDE (dataset, dump_no) FROM scanned"
)

STORE_DICTIONARY = f"WITH {_DICTIONARY_CTES} SELECT * FROM terms"

TRIPLE_STORE_BUILD = (
    f"WITH {_DICTIONARY_CTES} SELECT subj_id, pred_id, obj_id FROM encoded"
)

TRIPLE_STORE_MERGE = f"WITH {_DICTIONARY_CTES} SELECT * FROM encoded"

TRIPLE_STORE_INDEX = f"""
WITH {_DICTIONARY_CTES}
SELECT subj_id, pred_id, obj_id, row_number() OVER (ORDER BY pred_id, obj_id, subj_id) AS pred_rank,
    row_number() OVER (ORDER BY obj_id, subj_id, pred_id) AS obj_rank
FROM encoded
"""

TRIPLE_STORE_EXPORT = f"WITH {STATEMENTS_CTES} SELECT concat_ws(' ', subj, pred, obj, '.') AS line_text FROM triples"

SORT_LINES_IN_PLACE = """
SELECT row_number() OVER (ORDER BY line_text) AS line_rank, line_text FROM (SELECT DISTINCT * FROM rdf_lines)
"""

STORE_HEADER = f"""
WITH {STATEMENTS_CTES},
shared_terms AS (SELECT dataset, subj FROM statements INTERSECT SELECT dataset, obj FROM statements)
SELECT dataset, count(DISTINCT (subj, pred, obj)) AS triple_count, count(DISTINCT subj) AS subject_count,
    count(DISTINCT pred) AS predicate_count, count(DISTINCT obj) AS object_count,
    (SELECT count(*) FROM shared_terms t WHERE t.dataset = s.dataset) AS shared_count
FROM statements s GROUP BY dataset
"""

PREDICATE_STATISTICS = f"""
WITH {STATEMENTS_CTES},
fanned AS (
    SELECT *, count(*) OVER (PARTITION BY pred, subj) AS fan_out, count(*) OVER (PARTITION BY pred, obj) AS fan_in
    FROM triples
)
SELECT pred, count(*) AS triple_count, count(DISTINCT subj) AS subject_count, count(DISTINCT obj) AS object_count,
    count(*) FILTER (obj LIKE '"%') AS literal_count, max(fan_out) AS max_per_subject, max(fan_in) AS max_per_object
FROM fanned GROUP BY pred
"""

FREQUENT_OBJECTS = f"""
WITH {STATEMENTS_CTES}
SELECT obj, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS statement_total
FROM statements GROUP BY obj QUALIFY count_estimate * 2000 >= statement_total
"""

DATASET_LINKSETS = f"""
WITH {STATEMENTS_CTES},
described AS (
    SELECT DISTINCT dataset AS to_dataset, subj AS obj FROM statements WHERE pred = '<http://vocab.example/type>'
)
SELECT dataset AS from_dataset, pred, to_dataset, count(DISTINCT (subj, obj)) AS link_count,
    count(DISTINCT obj) AS target_count
FROM statements JOIN described USING (obj) WHERE dataset <> to_dataset GROUP BY ALL
"""

RDF_DUMP_DIFF = f"""
WITH {STATEMENTS_CTES},
steps AS (
    SELECT *, lag(dump_no) OVER (PARTITION BY dataset ORDER BY dump_no) AS earlier_no
    FROM (SELECT DISTINCT dataset, dump_no FROM rdf_lines) QUALIFY earlier_no IS NOT NULL
),
later AS (SELECT dataset, dump_no, subj, pred, obj FROM steps JOIN statements USING (dataset, dump_no)),
earlier AS (
    SELECT d.dataset, d.dump_no, subj, pred, obj
    FROM steps d JOIN statements s ON s.dataset = d.dataset AND s.dump_no = earlier_no
)
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""

# Exact values of the distinct counts that store_header_approx estimates.
EXACT_DISTINCT_COUNTS = f"""
WITH {STATEMENTS_CTES}
SELECT dataset IS NULL AS is_total, coalesce(dataset, '') AS dataset_name,
    count(DISTINCT (subj, pred, obj)) AS triple_count, count(DISTINCT subj) AS subject_count,
    count(DISTINCT obj) AS object_count
FROM statements GROUP BY ROLLUP (dataset)
"""

DISTINCT_TRIPLES = f"WITH {STATEMENTS_CTES} SELECT * FROM triples"
