"""Graph queries on compounds, proteins and measurements across all RDF dumps."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from stowline.functions import terms
from stowline.jobs import rdf
from stowline.operators import graphs, rdf_profiles
from stowline.operators.patterns import (
    Graph,
    StatementTable,
    both,
    union_solutions,
    find_first_matches,
    filter_exists,
    links,
    join_optional,
    match_patterns,
    filter_not_exists,
)
from stowline.plans.inputs import read_rdf_statements
from stowline.plans.site import BASE_IRI, vocabulary_term
from stowline.sinks.bindings import RESULT_WRITERS
from stowline.sources.ntriples import TRIPLE
from stowline.storage.workspace import materialize, work_folder

TYPE = vocabulary_term("type")
LABEL = vocabulary_term("label")
MASS = vocabulary_term("mass")
SAME_AS = vocabulary_term("sameAs")
INTERACTS_WITH = vocabulary_term("interactsWith")
SUBCLASS_OF = vocabulary_term("subClassOf")
OF_COMPOUND = vocabulary_term("compound")
TARGET = vocabulary_term("target")
POTENCY = vocabulary_term("potency")

COMPOUND = vocabulary_term("Compound")
PROTEIN = vocabulary_term("Protein")
MEASUREMENT = vocabulary_term("Measurement")

_PROBE = {
    "subj": "<http://data.example/corvane-atlas/protein/1>",
    "pred": TYPE,
    "obj": PROTEIN,
}

_PROPERTIES_BY_CLASS = f"""
SELECT typing.obj AS class_term, uses.pred, count(*) AS member_count, sum(uses.triple_count) AS triple_count
FROM {{triples}} AS typing
JOIN (SELECT subj, pred, count(*) AS triple_count FROM {{triples}} GROUP BY subj, pred) AS uses USING (subj)
WHERE typing.pred = '{TYPE}'
GROUP BY typing.obj, uses.pred
"""


def triple_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten matches and the match count for each of one triple's eight binding patterns."""
    patterns = {
        "".join(mask): {
            position: _PROBE[position]
            for position, symbol in zip(TRIPLE, mask)
            if symbol != "?"
        }
        for mask in product("S?", "P?", "O?")
    }
    return find_first_matches(
        read_rdf_statements(spark, data_dir).select(*TRIPLE).distinct(), patterns
    )


def sparql_select_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all compound and measurement properties as gzip files in every result format, and return them decoded."""
    types = _load_graph(spark, data_dir, TYPE)
    subjects = union_solutions(
        *(
            match_patterns(types, ("?subj", TYPE, rdf_class))
            for rdf_class in (COMPOUND, MEASUREMENT)
        )
    )
    # Filter by subject before deduplicating, since deduplication requires a shuffle.
    subgraph = StatementTable(
        filter_exists(read_rdf_statements(spark, data_dir).select(*TRIPLE), subjects)
    )

    def select_properties(graph: Graph) -> DataFrame:
        return match_patterns(graph, ("?subj", "?pred", "?obj"))

    output_dir = work_folder(spark, "bindings")
    result = rdf.run_query(
        spark,
        subgraph,
        output_dir,
        query=select_properties,
        formats=list(RESULT_WRITERS),
        compression="gzip",
    )
    subj, pred, obj = map(col, TRIPLE)
    return result.rows.select(
        terms.term_kind(subj).alias("subj_kind"),
        terms.term_value(subj).alias("subj_value"),
        terms.term_value(pred).alias("pred_value"),
        terms.term_kind(obj).alias("obj_kind"),
        terms.term_value(obj).alias("obj_value"),
        terms.language(obj).alias("obj_lang"),
        terms.datatype(obj).alias("obj_datatype"),
    )


def class_property_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count property usage by the instances of each class, using Spark SQL over the encoded store."""
    store_dir = work_folder(spark, "store")
    rdf.encode_store(read_rdf_statements(spark, data_dir), store_dir, base_iri=BASE_IRI)
    output_dir = work_folder(spark, "bindings")
    return rdf.run_query(
        spark, store_dir, output_dir, query=_PROPERTIES_BY_CLASS, compression="gzip"
    ).rows


def sparql_star_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compounds with a mass from 200 to 500, with their English labels if present."""
    graph = _load_graph(spark, data_dir, TYPE, MASS, LABEL)
    masses = match_patterns(
        graph, ("?compound", MASS, "?mass_term"), ("?compound", TYPE, COMPOUND)
    )
    in_mass_range = masses.withColumn("mass", _numeric_value("mass_term")).filter(
        col("mass").between(200, 500)
    )
    labels = match_patterns(graph, ("?compound", LABEL, "?label_term"))
    english_labels = labels.filter(terms.has_language(col("label_term"), "en"))
    return join_optional(in_mass_range, english_labels).select(
        "compound", "mass_term", "label_term", "mass"
    )


def sparql_chain_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate potency measurements per target for compounds with a mass below 500."""
    graph = _load_graph(spark, data_dir, TYPE, MASS, OF_COMPOUND, TARGET, POTENCY)
    low_mass_compounds = match_patterns(graph, ("?c", MASS, "?mass")).filter(
        _numeric_value("mass") < 500
    )
    # Pre-aggregate per measurement so that multiple potency values don't fan out the join.
    potencies = (
        match_patterns(graph, ("?m", POTENCY, "?p"))
        .select("m", _numeric_value("p").alias("p"))
        .dropna()
        .groupBy("m")
        .agg(
            F.min("p").alias("least"),
            F.sum("p").alias("total"),
            count("*").alias("values"),
        )
    )
    measurements = match_patterns(
        graph,
        ("?m", OF_COMPOUND, "?c"),
        ("?m", TYPE, MEASUREMENT),
        ("?m", TARGET, "?target_term"),
    )
    return (
        filter_exists(both(measurements, potencies), low_mass_compounds)
        .groupBy("target_term")
        .agg(
            count_distinct("m").alias("measurement_count"),
            count_distinct("c").alias("compound_count"),
            F.min("least").alias("min_potency"),
            (F.sum("total") / F.sum("values")).alias("mean_potency"),
        )
    )


def sparql_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compounds with no measurements under their own identifier or a direct ``sameAs`` alias."""
    graph = _load_graph(spark, data_dir, TYPE, OF_COMPOUND, SAME_AS)
    measured = match_patterns(graph, ("?m", OF_COMPOUND, "?alias")).select("alias")
    aliases = union_solutions(
        match_patterns(graph, ("?compound", SAME_AS, "?alias")),
        match_patterns(graph, ("?alias", SAME_AS, "?compound")),
    )
    aliases = aliases.filter(col("compound") != col("alias")).distinct()
    measured_and_aliases = union_solutions(
        measured.toDF("compound"), filter_exists(aliases, measured)
    )
    unmeasured = filter_not_exists(
        match_patterns(graph, ("?compound", TYPE, COMPOUND)), measured_and_aliases
    )
    alias_counts = aliases.groupBy("compound").agg(count("*").alias("alias_count"))
    return join_optional(unmeasured, alias_counts).fillna(0, ["alias_count"])


def sparql_cycle_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all triangles in the ``interactsWith`` graph."""
    triangles = graphs.triangles(_load_edges(spark, data_dir, INTERACTS_WITH))
    return triangles.select(*(col("nodes")[i] for i in range(3))).toDF(
        "first_term", "second_term", "third_term"
    )


def sparql_named_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each named graph, including the number of triples that appear in no other graph."""
    return rdf_profiles.profile_graphs(read_rdf_statements(spark, data_dir))


def subclass_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of ``subClassOf``, with the shortest distance to each superclass."""
    return graphs.shortest_paths(_load_edges(spark, data_dir, SUBCLASS_OF)).toDF(
        "class_term", "super_term", "distance"
    )


def same_as_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each term in the ``sameAs`` graph to the smallest term in its connected component."""
    components = graphs.connected_components(_load_edges(spark, data_dir, SAME_AS))
    return components.toDF("term", "canonical_term", "group_size")


def _load_graph(spark: SparkSession, data_dir: str, *predicates: str) -> Graph:
    """Materialize the distinct triples with the given predicates (default: all), so a query parses them only once."""
    triples = (
        read_rdf_statements(spark, data_dir, *predicates).select(*TRIPLE).distinct()
    )
    return StatementTable(materialize(triples), is_distinct=True)


def _load_edges(spark: SparkSession, data_dir: str, predicate: str) -> DataFrame:
    return links(
        StatementTable(read_rdf_statements(spark, data_dir, predicate)), predicate
    )


def _numeric_value(variable: str) -> Column:
    return terms.parse_numeric_literal(col(variable), vocabulary_term("decimal"))
