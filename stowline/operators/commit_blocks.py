"""Multi-source reachability over commit graphs, with each task searching a bounded block of commits.

A repository's commits are partitioned into small blocks in generation order; most repositories fit in
one block. Within a block, the origins that reach each commit are tracked as an integer bitmask.
Across blocks, pointer doubling propagates an origin along its primary-parent chain to all older blocks at once.
Spark then iterates only over the remainder: side branches that enter a block outside every chain followed so far.

A long-lived side branch, such as a release branch, would take one pass per block. A history that hasn't
converged after a few passes is therefore contracted to its boundary commits (those with a child in another block)
and searched recursively. The contracted graph has at most half the commits, so the recursion depth is logarithmic.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stowline.operators.generations import (
    build_jump_tables,
    follow_links,
    with_generations,
)
from stowline.operators.keyed import skew_join, repartition_for_parallelism
from stowline.operators.ordering import with_group_row_number
from stowline.operators.row_streams import map_rows
from stowline.storage.workspace import materialize, materialize_measuring

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 4096

_BLOCK = ["repo", "block"]
_COMMIT = ["repo", "commit_id"]
_ENTRIES_PER_SEARCH = 1024
_EXITS = "commit_id string, origin string"
_PASSES_BEFORE_CONTRACTING = 3


class BlockReachability:
    """Computes which ``origins`` reach each commit in a block from their entry points.

    ``reached`` maps a commit id to a bitmask with one bit per origin. Unlike ``parents``, its keys
    also include parent commits outside the block.
    """

    def __init__(self, commits: Iterable[dict], entries: Iterable[dict]):
        self.parents = {commit["commit_id"]: commit["parents"] for commit in commits}
        self.reached: dict[str, int] = {}
        origin_indexes: dict[str, int] = {}
        for entry in entries:
            bit = 1 << origin_indexes.setdefault(entry["origin"], len(origin_indexes))
            self.reached[entry["commit_id"]] = (
                self.reached.get(entry["commit_id"], 0) | bit
            )
        self.origins = list(origin_indexes)
        order = self._children_first()
        # An acyclic history converges in one sweep. Only cycles need more.
        while self._sweep(order):
            pass

    def named(self, mask: int) -> Iterator[str]:
        """Yield the origins whose bits are set in ``mask``."""
        while mask:
            lowest_bit = mask & -mask
            yield self.origins[lowest_bit.bit_length() - 1]
            mask ^= lowest_bit

    def _children_first(self) -> list[str]:
        visited, postorder = set(), []
        stack = [(None, iter(list(self.reached)))]
        while stack:
            commit = next(
                (
                    node
                    for node in stack[-1][1]
                    if node in self.parents and node not in visited
                ),
                None,
            )
            if commit is None:
                postorder.append(stack.pop()[0])
            else:
                visited.add(commit)
                stack.append((commit, iter(self.parents[commit])))
        return postorder[-2::-1]

    def _sweep(self, order: list[str]) -> bool:
        changed = False
        for commit in order:
            mask = self.reached[commit]
            for parent in self.parents[commit]:
                if mask & ~(parent_mask := self.reached.get(parent, 0)):
                    self.reached[parent], changed = parent_mask | mask, True
        return changed


def search(
    starts: DataFrame,
    commits: DataFrame,
    result_fn: Callable[[BlockReachability], Iterable[tuple]],
    schema: str,
    block_size: int = BLOCK_SIZE,
    common_origin: str | None = None,
) -> DataFrame:
    """Apply ``result_fn`` to each block reachable from ``starts`` (repo, origin, commit_id).

    Returns its rows, prefixed with ``repo`` and ``block``. Ids that match no commit in the repository are ignored.
    A block with many origins is split across tasks, each handling a subset of them plus ``common_origin``.
    """
    blocks, max_blocks = _assign_blocks(commits, block_size)

    def with_block(df: DataFrame) -> DataFrame:
        return skew_join(
            df.select(*_COMMIT, "origin").distinct(),
            blocks.select(*_COMMIT, "block"),
            _COMMIT,
        )

    entries = frontier = with_block(starts)
    jump_tables = (
        build_jump_tables(_build_cross_block_links(blocks), max_blocks)
        if max_blocks > 1
        else []
    )
    passes = 0
    while max_blocks > 1:
        exits = follow_links(
            _search_blocks(frontier, blocks, _iter_block_exits, _EXITS).drop("block"),
            jump_tables,
        )
        if passes == _PASSES_BEFORE_CONTRACTING:
            exits = exits.unionByName(
                _find_reachable_boundary_commits(frontier, blocks, block_size)
            )
        passes += 1
        combined = entries.withColumn("is_new", lit(False)).union(
            with_block(exits).withColumn("is_new", lit(True))
        )
        visited, metrics = materialize_measuring(
            combined.groupBy(entries.columns).agg(bool_and("is_new").alias("is_new")),
            new=count_if("is_new"),
        )
        entries = visited.drop("is_new")
        frontier = visited.filter("is_new").drop("is_new")
        if not metrics["new"]:
            break
    return _search_blocks(entries, blocks, result_fn, schema, common_origin)


def find_reachable_commits(
    starts: DataFrame, commits: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one (repo, origin, commit_id) row for each commit reachable from each origin in ``starts``."""
    return search(
        starts, commits, _reached, "origin string, commit_id string", block_size
    ).drop("block")


def _find_reachable_boundary_commits(
    starts: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Return all boundary commits reachable from ``starts``, which must be boundary commits themselves.

    In the contracted graph, a commit's parents are the block exits it reaches. A repository yields no rows if
    contraction would keep over half its commits or increase its total of commits and edges. Both are checked
    before any edge is enumerated.
    """
    blocks = skew_join(blocks, starts.select("repo").distinct(), ["repo"], "left_semi")
    boundary = materialize(_find_boundary_commits(blocks))
    graph_size = col("commits") + col("links")
    original = blocks.groupBy("repo").agg(
        count("*").alias("commits"), F.sum(array_size("parents")).alias("links")
    )
    reduced = _search_blocks(
        boundary, blocks, _count_boundary_nodes_and_edges, "gates bigint, exits bigint"
    ).groupBy("repo")
    counts = original.join(
        reduced.agg(F.sum("gates").alias("gates"), F.sum("exits").alias("exits")),
        "repo",
    )
    should_contract = (2 * col("gates") <= col("commits")) & (
        col("gates") + col("exits") <= graph_size
    )
    eligible = skew_join(
        boundary,
        materialize(counts.filter(should_contract).select("repo")),
        ["repo"],
        "left_semi",
    )
    contracted = _search_blocks(
        eligible,
        blocks,
        _get_boundary_parents,
        "commit_id string, parents array<string>",
    )
    return find_reachable_commits(starts, materialize(contracted), block_size)


def _assign_blocks(commits: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return the commits with a ``block`` column, and the maximum number of blocks in any repository."""
    commits = commits.select(*_COMMIT, array_compact("parents").alias("parents"))
    large_repos = (
        commits.groupBy("repo").count().filter(col("count") > block_size).select("repo")
    )
    unsplit = commits.withColumn("block", lit(0).cast("bigint"))
    if large_repos.isEmpty():
        return unsplit, 1
    numbered = with_generations(skew_join(commits, large_repos, ["repo"]))
    ranked = with_group_row_number(
        numbered, ["repo"], ["generation", "commit_id"], "block"
    ).drop("generation")
    split = ranked.withColumn("block", ceil(col("block") / block_size))
    combined = skew_join(unsplit, large_repos, ["repo"], "left_anti").unionByName(
        split, allowMissingColumns=True
    )
    blocks, metrics = materialize_measuring(combined, most=F.max("block"))
    return blocks, metrics["most"]


def _build_cross_block_links(blocks: DataFrame) -> DataFrame:
    """Link each commit where a primary-parent chain enters a block to the ``target`` where it enters the next."""
    chains = blocks.withColumn("parents", array_compact(array("line")))
    exits = _search_blocks(
        _find_boundary_commits(chains), chains, _iter_block_exits, _EXITS
    )
    return exits.select("repo", "origin", "commit_id").toDF(*_COMMIT, "target")


def _find_boundary_commits(blocks: DataFrame) -> DataFrame:
    """Return the commits with a child in another block, each as an entry point that is its own ``origin``."""
    children = blocks.select("repo", explode("parents"), "block").toDF(
        *_COMMIT, "child_block"
    )
    boundary = skew_join(children, blocks.select(*_COMMIT, "block"), _COMMIT).filter(
        "block != child_block"
    )
    return (
        boundary.select(*_COMMIT, "block")
        .distinct()
        .withColumn("origin", col("commit_id"))
    )


def _search_blocks(
    entries: DataFrame,
    blocks: DataFrame,
    result_fn: Callable,
    schema: str,
    common_origin: str | None = None,
) -> DataFrame:
    search_counts = entries.groupBy(_BLOCK).agg(
        ceil(count("*") / _ENTRIES_PER_SEARCH).alias("searches")
    )
    bucket = array(pmod(xxhash64("origin"), "searches"))
    all_buckets = sequence(lit(0), col("searches") - 1)
    searches = (
        skew_join(entries, search_counts, _BLOCK)
        .withColumn(
            "search_no",
            explode(
                when(col("origin") == common_origin, all_buckets).otherwise(bucket)
            ),
        )
        .groupBy(*_BLOCK, "search_no")
        .agg(collect_list(struct("origin", "commit_id")).alias("entries"))
    )
    graphs = blocks.groupBy(_BLOCK).agg(
        collect_list(struct("commit_id", "parents")).alias("commits")
    )
    # With the same key order as the groupBy above, Spark would drop this exchange and then coalesce the searches.
    inputs = repartition_for_parallelism(
        skew_join(searches, graphs, _BLOCK), "search_no", *_BLOCK
    )

    def run_searches(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (repo, block, *row)
            for repo, block, *graph in rows
            for row in result_fn(BlockReachability(*graph))
        )

    return map_rows(
        inputs.select(*_BLOCK, "commits", "entries"),
        run_searches,
        f"repo string, block bigint, {schema}",
    )


def _reached(block: BlockReachability) -> Iterator[tuple[str, str]]:
    return (
        (origin, commit)
        for commit in block.parents
        for origin in block.named(block.reached.get(commit, 0))
    )


def _count_boundary_nodes_and_edges(
    block: BlockReachability,
) -> Iterator[tuple[int, int]]:
    yield len(block.origins), sum(
        mask.bit_count()
        for node, mask in block.reached.items()
        if node not in block.parents
    )


def _get_boundary_parents(block: BlockReachability) -> Iterable[tuple[str, list[str]]]:
    parents = {boundary_commit: [] for boundary_commit in block.origins}
    for commit, boundary_commit in _iter_block_exits(block):
        parents[boundary_commit].append(commit)
    return parents.items()


def _iter_block_exits(block: BlockReachability) -> Iterator[tuple[str, str]]:
    exits = (
        (commit, mask)
        for commit, mask in block.reached.items()
        if commit not in block.parents
    )
    return ((commit, origin) for commit, mask in exits for origin in block.named(mask))
