"""Counts, profiles and diffs of RDF statements. The input may contain duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    posexplode,
    when,
    xxhash64,
)

from stowline.functions.file_types import is_line_based_rdf
from stowline.functions.terms import is_literal
from stowline.operators.keyed import fan_out_join, skew_join, estimate_partition_count
from stowline.sources.blobs import decode_objects, text_lines
from stowline.sources.ntriples import TRIPLE, parse_lines, valid_statements
from stowline.storage.workspace import materialize, materialize_measuring

# 2**14 registers give the distinct counts a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def compute_header_counts(
    statements: DataFrame, group_cols: Sequence[str], row_estimate: int | None = None
) -> DataFrame:
    """Count each group's distinct triples, subjects, predicates, objects and shared subject/object terms.

    Statements are repartitioned to a bounded size before deduplication, so no task holds all triples of its
    input split. ``row_estimate`` avoids an extra pass to count the statements and does not affect the result.
    """
    term_count = len(TRIPLE) * (
        statements.count() if row_estimate is None else row_estimate
    )
    num_partitions = estimate_partition_count(statements.sparkSession, term_count)
    triples = (
        statements.select(*group_cols, *TRIPLE)
        .repartition(num_partitions, *group_cols, *TRIPLE)
        .distinct()
    )
    occurrences = _explode_terms(triples, TRIPLE)
    terms = occurrences.groupBy(*group_cols, "term").agg(
        *(count_if(col("position") == i).alias(name) for i, name in enumerate(TRIPLE))
    )
    is_subject, is_predicate, is_object = (col(name) > 0 for name in TRIPLE)
    return terms.groupBy(*group_cols).agg(
        F.sum("subj").alias("triple_count"),
        count_if(is_subject).alias("subject_count"),
        count_if(is_predicate).alias("predicate_count"),
        count_if(is_object).alias("object_count"),
        count_if(is_subject & is_object).alias("shared_count"),
    )


def estimate_counts(statements: DataFrame) -> DataFrame:
    """Estimate distinct triple, subject and object counts per dataset, plus a grand total row.

    Only HyperLogLog sketches are shuffled, never triples. The total is the union of the sketches.
    """
    hashes = {
        "triple_estimate": xxhash64(*TRIPLE),
        "subject_estimate": xxhash64("subj"),
        "object_estimate": xxhash64("obj"),
    }
    hashed = statements.withColumns(hashes).select("dataset", *hashes)
    sketches = materialize(
        hashed.groupBy("dataset").agg(
            *(hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in hashes)
        )
    )
    overall = sketches.agg(
        lit("").alias("dataset"),
        *(hll_union_agg(name, True).alias(name) for name in hashes),
    )
    combined = sketches.withColumn("is_total", lit(False)).union(
        overall.withColumn("is_total", lit(True))
    )
    return combined.select(
        "is_total",
        "dataset",
        *(hll_sketch_estimate(name).alias(name) for name in hashes),
    )


def profile_predicates(statements: DataFrame) -> DataFrame:
    """Return each predicate's distinct triple, subject, object and literal counts, and maximum fan-out and fan-in."""
    occurrences = _explode_terms(statements.select(*TRIPLE).distinct(), ("subj", "obj"))
    terms = occurrences.groupBy("pred", "position", "term").count()
    is_subject = col("position") == 0

    def triple_count_if(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    return terms.groupBy("pred").agg(
        F.sum(triple_count_if(is_subject)).alias("triple_count"),
        count_if(is_subject).alias("subject_count"),
        count_if(~is_subject).alias("object_count"),
        F.sum(triple_count_if(is_literal(col("term")))).alias("literal_count"),
        F.max(triple_count_if(is_subject)).alias("max_per_subject"),
        F.max(triple_count_if(~is_subject)).alias("max_per_object"),
    )


def profile_graphs(statements: DataFrame) -> DataFrame:
    """Count each graph's distinct triples and subjects, and the triples exclusive to that graph."""
    graph_term = coalesce("graph_term", lit("default")).alias("graph_term")
    quads = statements.select(*TRIPLE, graph_term).distinct()
    graph_counts = quads.groupBy("graph_term").agg(
        count("*").alias("triple_count"), count_distinct("subj").alias("subject_count")
    )
    exclusive_counts = (
        quads.groupBy(*TRIPLE)
        .agg(count("*").alias("graphs"), F.min("graph_term").alias("graph_term"))
        .groupBy("graph_term")
        .agg(count_if(col("graphs") == 1).alias("exclusive_count"))
    )
    return graph_counts.join(exclusive_counts, "graph_term", "left").fillna(
        0, ["exclusive_count"]
    )


def compute_linksets(statements: DataFrame, type_predicate: str) -> DataFrame:
    """Count links, by predicate, from each dataset to terms whose type is declared in another dataset."""
    is_type_statement = col("pred") == type_predicate
    relevant = statements.filter(is_type_statement | ~is_literal(col("obj")))
    triples = materialize(relevant.select("dataset", *TRIPLE).distinct())
    typed_terms = triples.filter(is_type_statement).select(
        col("dataset").alias("to_dataset"), col("subj").alias("obj")
    )
    targets = triples.groupBy(
        col("dataset").alias("from_dataset"), "pred", "obj"
    ).count()
    return (
        fan_out_join(typed_terms.distinct(), targets, ["obj"])
        .filter(col("from_dataset") != col("to_dataset"))
        .groupBy("from_dataset", "pred", "to_dataset")
        .agg(F.sum("count").alias("link_count"), count("*").alias("target_count"))
    )


def find_frequent_objects(statements: DataFrame, least_share: float) -> DataFrame:
    """Return exact counts of the objects that occur in at least ``least_share`` of statements, including duplicates."""
    counts, metrics = materialize_measuring(
        statements.groupBy("obj").agg(count("*").alias("use_count")),
        statements=F.sum("use_count"),
    )
    total = lit(metrics["statements"]).cast("bigint")
    return counts.filter(col("use_count") / total >= least_share).withColumn(
        "statement_total", total
    )


def diff_dumps(lines: DataFrame, base_iri: str) -> DataFrame:
    """Return the triples each dump adds or removes relative to its dataset's previous dump.

    Each statement is exploded into the comparisons with the previous and next dumps, so one aggregation
    computes all diffs. Datasets with a single dump are filtered out before parsing.
    """
    # The window runs over one row per dump, not per line.
    previous_dump_no = lag("dump_no").over(
        Window.partitionBy("dataset").orderBy("dump_no")
    )
    dump_pairs = (
        lines.select("dataset", "dump_no")
        .distinct()
        .withColumn("earlier", previous_dump_no)
        .dropna()
    )
    pair_sides = dump_pairs.select(
        "dataset",
        col("dump_no").alias("later"),
        explode(array("earlier", "dump_no")).alias("dump_no"),
    )
    pairs_by_dump = materialize(
        pair_sides.groupBy("dataset", "dump_no").agg(
            collect_list("later").alias("laters")
        )
    )
    statements = valid_statements(
        parse_lines(skew_join(lines, pairs_by_dump, ["dataset", "dump_no"]), base_iri)
    )
    is_later = col("dump_no") == col("later")
    return (
        statements.withColumn("later", explode("laters"))
        .groupBy("dataset", "later", *TRIPLE)
        .agg(
            bool_or(is_later).alias("in_later"), bool_or(~is_later).alias("in_earlier")
        )
        .filter(col("in_later") != col("in_earlier"))
        .select(
            "dataset",
            col("later").alias("dump_no"),
            *TRIPLE,
            when(col("in_later"), "added").otherwise("removed").alias("change_kind"),
        )
    )


def validate_stored_files(blobs: DataFrame) -> DataFrame:
    """Classify each stored N-Triples or N-Quads file as valid, empty, invalid or undecodable."""
    files = blobs.filter(is_line_based_rdf(col("file_path")))
    lines = parse_lines(text_lines(decode_objects(files)), base_iri="")
    is_invalid = ~col("is_valid")
    is_decoded = count("problem") == 0
    counts = lines.groupBy("object_key").agg(
        when(is_decoded, count_if("is_valid")).alias("statement_count"),
        when(is_decoded, count_if(is_invalid)).alias("bad_count"),
        F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
    )
    verdict = (
        when(col("bad_count").isNull(), "undecodable")
        .when(col("bad_count") > 0, "invalid")
        .when(col("statement_count") == 0, "empty")
        .otherwise("valid")
    )
    return counts.select("object_key", verdict.alias("verdict"), *counts.columns[1:])


def _explode_terms(triples: DataFrame, positions: Sequence[str]) -> DataFrame:
    return triples.select("*", posexplode(array(*positions)).alias("position", "term"))
