"""Generation numbers, which order a commit graph by topology rather than by timestamp.

Each commit has a primary parent, stored in ``line``, and its generation is the length of the primary-parent chain
to a root. Pointer doubling computes all chain lengths at once. Commits then switch to their highest-generation
parent and the lengths are recomputed, for as long as their total grows by over 50%. Both loops therefore take a
logarithmic number of passes. The numbers only serve to co-locate related commits, so they needn't be exact
longest-path lengths.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    zeroifnull,
)

from stowline.operators.keyed import skew_join
from stowline.storage.workspace import materialize, materialize_measuring

_JUMPS_PER_PASS = 3
_WORTHWHILE_GROWTH = 1.5


def with_generations(commits: DataFrame) -> DataFrame:
    """Add ``generation`` and the primary parent ``line`` to commits (repo, commit_id, parents).

    Root commits get generation 0 and a null ``line``.
    """
    nodes, counts = materialize_measuring(
        commits.withColumn("node", monotonically_increasing_id()), all=count("*")
    )
    parent_lookup = nodes.select(
        "repo", col("commit_id").alias("line"), col("node").alias("parent")
    )
    parent_refs = nodes.select(
        "repo", "node", posexplode("parents").alias("parent_no", "line")
    )
    edges = skew_join(parent_refs, parent_lookup, ["repo", "line"]).select(
        "node", "parent_no", "parent"
    )
    edges = materialize(edges.filter(col("parent") != col("node")))
    primary_edges = materialize(
        edges.groupBy("node").agg(min_by("parent", "parent_no").alias("parent"))
    )
    generations, total = _compute_generations(primary_edges, counts["all"])
    previous_total = 0
    while total > _WORTHWHILE_GROWTH * previous_total:
        ranked = skew_join(
            edges, generations.toDF("parent", "generation"), ["parent"], "left"
        ).fillna(0)
        deepest = ranked.groupBy("node").agg(
            F.max(struct("generation", -col("parent_no"), "parent")).alias("best")
        )
        best_parents, metrics = materialize_measuring(
            deepest.join(generations, "node"),
            longer=count_if(col("best.generation") >= col("generation")),
        )
        if not metrics["longer"]:
            break
        primary_edges = best_parents.select("node", "best.parent")
        previous_total = total
        generations, total = _compute_generations(primary_edges, counts["all"])
    resolved = skew_join(primary_edges, parent_lookup.drop("repo"), ["parent"]).join(
        generations, "node"
    )
    return materialize(
        nodes.join(resolved, "node", "left")
        .fillna(0, ["generation"])
        .drop("node", "parent")
    )


def build_jump_tables(links: DataFrame, longest: int) -> list[DataFrame]:
    """Build jump tables of 1, 2, 4, ... steps from links (repo, commit_id, target).

    ``longest`` is the maximum number of commits in a chain.
    """
    jump_tables = [materialize(links)]
    while 1 << len(jump_tables) < longest:
        next_hops = jump_tables[-1].toDF("repo", "target", "further")
        doubled = skew_join(jump_tables[-1], next_hops, ["repo", "target"]).drop(
            "target"
        )
        jump_tables.append(materialize(doubled.withColumnRenamed("further", "target")))
    return jump_tables


def follow_links(starts: DataFrame, strides: list[DataFrame]) -> DataFrame:
    """Expand each distinct row of ``starts`` to every ``commit_id`` along its chain.

    ``strides`` is the output of :func:`build_jump_tables`.
    """
    for jump_table in reversed(strides):
        commit_ids = explode(array_compact(array("commit_id", "target")))
        joined = skew_join(starts, jump_table, ["repo", "commit_id"], "left")
        starts = joined.withColumn("commit_id", commit_ids).drop("target").distinct()
    return starts


def _compute_generations(
    primary_edges: DataFrame, commit_count: int
) -> tuple[DataFrame, int]:
    """Return the ``generation`` of every non-root node and the sum of those generations, breaking any cycles."""
    pointers = primary_edges.select(
        "node", col("parent").alias("ahead"), lit(1).cast("bigint").alias("generation")
    )
    # A node that has reached its root points to a unique negative sentinel, to avoid a hot join key.
    next_pointer = coalesce("further", -1 - col("node")).alias("ahead")
    generation = (col("generation") + zeroifnull("steps")).alias("generation")
    for _ in range(math.ceil(math.log(commit_count + 2, _JUMPS_PER_PASS + 1))):
        jumps = pointers.toDF("ahead", "further", "steps")
        for _ in range(_JUMPS_PER_PASS):
            pointers = skew_join(pointers, jumps, ["ahead"], "left").select(
                "node", next_pointer, generation
            )
        pointers, metrics = materialize_measuring(
            pointers,
            on_the_way=count_if(col("ahead") >= 0),
            total=zeroifnull(F.sum("generation")),
        )
        if not metrics["on_the_way"]:
            return pointers.drop("ahead"), metrics["total"]
    # Any unresolved node now points into a cycle. Every cycle has an edge to a higher node id, so drop those edges.
    cycle_nodes = pointers.select(col("ahead").alias("node")).distinct()
    edges_to_drop = primary_edges.filter(col("parent") > col("node")).join(
        cycle_nodes, "node", "left_semi"
    )
    return _compute_generations(
        materialize(primary_edges.join(edges_to_drop, "node", "left_anti")),
        commit_count,
    )
