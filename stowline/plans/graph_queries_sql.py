"""DuckDB reference queries for :mod:`stowline.plans.graph_queries`."""

from stowline.plans.inputs_sql import STATEMENTS_CTES

_FACTS_CTES = rf"""{STATEMENTS_CTES},
facts AS (
    SELECT subj, regexp_extract(pred, '^<http://vocab\.example/(.*)>$', 1) AS property, obj,
        try_cast(regexp_extract(obj, '^"(-?[0-9]+(\.[0-9]+)?)"\^\^<http://vocab\.example/decimal>$', 1) AS DOUBLE)
        AS amount
    FROM triples
),
compounds AS (SELECT subj FROM facts WHERE property = 'type' AND obj = '<http://vocab.example/Compound>'),
measurements AS (SELECT subj FROM facts WHERE property = 'type' AND obj = '<http://vocab.example/Measurement>'),
both_ways AS (SELECT subj, property, obj FROM facts UNION SELECT obj, property, subj FROM facts)"""

TRIPLE_PATTERN_MATCH = f"""
WITH {STATEMENTS_CTES},
tried AS (SELECT *, unnest(['SPO', 'SP?', 'S?O', 'S??', '?PO', '?P?', '??O', '???']) AS pattern_name FROM triples)
SELECT pattern_name, (row_number() OVER (PARTITION BY pattern_name ORDER BY subj, pred, obj))::INT AS match_no,
    subj, pred, obj, count(*) OVER (PARTITION BY pattern_name) AS match_count
FROM tried
WHERE (pattern_name[1] = '?' OR subj = '<http://data.example/corvane-atlas/protein/1>')
    AND (pattern_name[2] = '?' OR pred = '<http://vocab.example/type>')
    AND (pattern_name[3] = '?' OR obj = '<http://vocab.example/Protein>')
QUALIFY match_no <= 10
"""

CLASS_PROPERTY_USAGE = f"""
WITH {_FACTS_CTES}
SELECT c.obj AS class_term, pred, count(DISTINCT subj) AS member_count, count(*) AS triple_count
FROM (FROM facts WHERE property = 'type') c JOIN triples USING (subj) GROUP BY ALL
"""

SPARQL_STAR_OPTIONAL = f"""
WITH {_FACTS_CTES}
SELECT subj AS compound, m.obj AS mass_term, l.obj AS label_term, m.amount AS mass
FROM compounds
JOIN (FROM facts WHERE property = 'mass' AND amount BETWEEN 200 AND 500) m USING (subj)
LEFT JOIN (FROM facts WHERE property = 'label' AND regexp_matches(obj, '"@[eE][nN](-[^"]*)?$')) l USING (subj)
"""

SPARQL_CHAIN_AGGREGATE = f"""
WITH {_FACTS_CTES}
SELECT t.obj AS target_term, count(DISTINCT subj) AS measurement_count, count(DISTINCT c.obj) AS compound_count,
    min(p.amount) AS min_potency, avg(p.amount) AS mean_potency
FROM measurements
JOIN (FROM facts WHERE property = 'compound') c USING (subj)
JOIN (FROM facts WHERE property = 'target') t USING (subj)
JOIN (FROM facts WHERE property = 'potency' AND amount IS NOT NULL) p USING (subj)
WHERE c.obj IN (SELECT subj FROM facts WHERE property = 'mass' AND amount < 500)
GROUP BY t.obj
"""

SPARQL_NOT_EXISTS = f"""
WITH {_FACTS_CTES},
measured AS (SELECT obj FROM facts WHERE property = 'compound'),
aliases AS (SELECT subj, obj FROM both_ways WHERE property = 'sameAs' AND subj <> obj)
SELECT subj AS compound, count(obj) AS alias_count FROM compounds LEFT JOIN aliases USING (subj)
WHERE subj NOT IN (FROM measured) AND subj NOT IN (SELECT subj FROM aliases SEMI JOIN measured USING (obj))
GROUP BY subj
"""

SPARQL_CYCLE_PATTERN = f"""
WITH {_FACTS_CTES},
rising AS (SELECT subj, obj FROM both_ways WHERE property = 'interactsWith' AND subj < obj)
SELECT a.subj AS first_term, b.subj AS second_term, b.obj AS third_term
FROM rising a JOIN rising b ON b.subj = a.obj JOIN rising c ON c.subj = a.subj AND c.obj = b.obj
"""

SPARQL_NAMED_GRAPHS = f"""
WITH {STATEMENTS_CTES},
quads AS (
    SELECT *, count(*) OVER (PARTITION BY subj, pred, obj) AS graph_count
    FROM (SELECT DISTINCT subj, pred, obj, coalesce(graph_term, 'default') AS graph_term FROM statements)
)
SELECT graph_term, count(*) AS triple_count, count(DISTINCT subj) AS subject_count,
    count(*) FILTER (graph_count = 1) AS exclusive_count
FROM quads GROUP BY graph_term
"""

SUBCLASS_CLOSURE = f"""
WITH RECURSIVE {_FACTS_CTES},
steps AS (SELECT subj, obj FROM facts WHERE property = 'subClassOf'),
walks AS (
    SELECT subj AS class_term, obj AS super_term, [obj] AS seen FROM steps
    UNION
    SELECT class_term, obj, list_append(seen, obj) FROM walks JOIN steps ON subj = super_term
    WHERE NOT list_contains(seen, obj)
)
SELECT class_term, super_term, min(len(seen))::INT AS distance FROM walks GROUP BY ALL
"""

SAME_AS_COMPONENTS = f"""
WITH RECURSIVE {_FACTS_CTES},
steps AS (SELECT subj, obj FROM both_ways WHERE property = 'sameAs'),
reached AS (
    SELECT subj AS term, subj AS peer FROM steps
    UNION
    SELECT term, obj FROM reached JOIN steps ON subj = peer
)
SELECT term, min(peer) AS canonical_term, count(*) AS group_size FROM reached GROUP BY term
"""
