"""Graph queries as DataFrame operations.

A pattern is a (subject, predicate, object) tuple of terms and ``?variables``. Its solutions are a
DataFrame with one column of terms per variable, so filtering, grouping, ordering and limits use
native Spark operations, with helpers from :mod:`stowline.functions.terms`::

    compounds = match_patterns(graph, ("?c", TYPE, COMPOUND), ("?c", MASS, "?mass"))
    labelled = join_optional(compounds, match_patterns(graph, ("?c", LABEL, "?label")))

An unbound variable is null and, as in SPARQL, is compatible with any term. To be combined, two
queries must share a variable that is always bound in both.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, isnull, lit, when

from stowline.operators.graphs import shortest_paths
from stowline.operators.keyed import skew_join
from stowline.operators.ordering import top_n_per_group
from stowline.sources.ntriples import TRIPLE

TriplePattern = tuple[str, str, str]

# Column metadata key marking a variable that is unbound in some solutions.
_MAY_BE_UNBOUND_KEY = "may_be_unbound"


class Graph(Protocol):
    """A triple source that supports pattern matching, such as a statement table or an encoded store."""

    def match(self, **bound_terms: str) -> DataFrame:
        """Return the distinct triples (subj, pred, obj) with the given terms in the given positions."""


@dataclass(frozen=True)
class StatementTable:
    """A graph backed by a statement table, which may contain duplicates unless ``is_distinct`` is set."""

    statements: DataFrame
    is_distinct: bool = False

    def match(self, **bound_terms: str) -> DataFrame:
        matches = self.statements.filter(has_terms(bound_terms)).select(*TRIPLE)
        return matches if self.is_distinct else matches.distinct()


def has_terms(bound_terms: Mapping[str, str]) -> Column:
    """Return a condition that is true when every named column equals its given term."""
    return reduce(
        operator.and_,
        (col(name) == term for name, term in bound_terms.items()),
        lit(True),
    )


def match_patterns(graph: Graph, *patterns: TriplePattern) -> DataFrame:
    """Return the solutions that match all patterns. Each pattern must share a variable with an earlier one."""
    return reduce(both, (_match_pattern(graph, pattern) for pattern in patterns))


def both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join the solutions of two queries on their shared variables."""
    return union_solutions(
        *(
            _join_solutions(left_part, right_part, "inner")
            for left_part in _split_by_bound_variables(left, right)
            for right_part in _split_by_bound_variables(right, left)
        )
    )


def join_optional(required: DataFrame, optional: DataFrame) -> DataFrame:
    """Left join the ``required`` solutions with ``optional``, like SPARQL's OPTIONAL.

    Uses an inner join plus an anti join: unlike an outer join, these can be split when ``optional`` has a hot key.
    """
    return union_solutions(
        both(required, optional), filter_not_exists(required, optional)
    )


def filter_exists(kept: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the solutions with a match in ``evidence`` (semi join). Multiple matches don't duplicate rows."""
    matched = []
    for remaining in _split_by_bound_variables(kept, evidence):
        for evidence_part in _split_by_bound_variables(evidence, kept):
            matched.append(_filter(remaining, evidence_part, "left_semi"))
            remaining = _filter(remaining, evidence_part, "left_anti")
    return union_solutions(*matched)


def filter_not_exists(kept: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the solutions with no match in ``evidence`` (anti join)."""
    anti_join = partial(_filter, how="left_anti")
    return union_solutions(
        *(
            reduce(anti_join, _split_by_bound_variables(evidence, kept), part)
            for part in _split_by_bound_variables(kept, evidence)
        )
    )


def union_solutions(*alternatives: DataFrame) -> DataFrame:
    """Union the solutions of all alternatives. Variables missing from an alternative are unbound in its rows."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), alternatives
    )
    for name in combined.columns:
        if not all(_is_always_bound(alternative, name) for alternative in alternatives):
            combined = combined.withMetadata(name, {_MAY_BE_UNBOUND_KEY: True})
    return combined


def links(graph: Graph, predicate: str) -> DataFrame:
    """Return a predicate's triples as an edge table for :mod:`stowline.operators.graphs`."""
    return match_patterns(graph, ("?source", predicate, "?target"))


def match_transitive_path(graph: Graph, pattern: TriplePattern) -> DataFrame:
    """Match a pattern against the transitive closure of its predicate."""
    predicate = pattern[1]
    closure = shortest_paths(links(graph, predicate)).select(
        "source", lit(predicate), "target"
    )
    return _match_pattern(
        StatementTable(closure.toDF(*TRIPLE), is_distinct=True), pattern
    )


def find_first_matches(
    triples: DataFrame, patterns: Mapping[str, Mapping[str, str]], limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` matches and the match count of each named pattern, matching all in one pass.

    ``triples`` must be distinct. Each pattern maps its bound positions to their terms.
    """
    matched_names = array(
        *(when(has_terms(bound_terms), name) for name, bound_terms in patterns.items())
    )
    matches = triples.withColumn("pattern_name", explode(matched_names)).dropna(
        subset="pattern_name"
    )
    match_counts = matches.groupBy("pattern_name").agg(count("*").alias("match_count"))
    first_matches = top_n_per_group(
        matches, ["pattern_name"], TRIPLE, limit, "match_no"
    )
    return first_matches.join(match_counts, "pattern_name").select(
        "pattern_name", "match_no", *TRIPLE, "match_count"
    )


def _match_pattern(graph: Graph, pattern: TriplePattern) -> DataFrame:
    terms_by_position = dict(zip(TRIPLE, pattern, strict=True))
    matches = graph.match(
        **{
            position: term
            for position, term in terms_by_position.items()
            if term[0] != "?"
        }
    )
    variables: dict[str, str] = {}
    for position, term in terms_by_position.items():
        if term[0] == "?" and variables.setdefault(term[1:], position) != position:
            matches = matches.filter(col(position) == col(variables[term[1:]]))
    return matches.select(
        *(col(position).alias(name) for name, position in variables.items())
    )


def _is_always_bound(solutions: DataFrame, variable: str) -> bool:
    return (
        variable in solutions.columns
        and _MAY_BE_UNBOUND_KEY not in solutions.schema[variable].metadata
    )


def _split_by_bound_variables(
    solutions: DataFrame, other: DataFrame
) -> list[DataFrame]:
    """Split the solutions by which shared variables are bound, dropping the unbound ones from each part."""
    parts = [solutions]
    for name in _get_shared_variables(solutions, other):
        if not _is_always_bound(solutions, name):
            bound_parts = [
                part.dropna(subset=name).withMetadata(name, {}) for part in parts
            ]
            parts = bound_parts + [
                part.filter(isnull(name)).drop(name) for part in parts
            ]
    return parts


def _get_shared_variables(left: DataFrame, right: DataFrame) -> list[str]:
    shared = [name for name in left.columns if name in right.columns]
    if not shared:
        raise ValueError(
            f"{left.columns} and {right.columns} have no variable in common that is always bound"
        )
    return shared


def _join_solutions(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return skew_join(left, right, _get_shared_variables(left, right), how)


def _filter(kept: DataFrame, evidence: DataFrame, how: str) -> DataFrame:
    return _join_solutions(
        kept, evidence.select(_get_shared_variables(kept, evidence)).distinct(), how
    )
