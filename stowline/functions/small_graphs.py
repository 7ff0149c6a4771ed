"""Breadth-first search over graphs small enough to fit in a single row.

This traverses millions of small graphs, such as the stages of a lock file, in a single pass,
whereas iterative joins would need one shuffle per level. Nodes are 1-based array indices.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    element_at,
    flatten,
    size,
    transform,
    when,
)


def bfs_levels(successors: Column, start: Column) -> Column:
    """Return an array of BFS levels, where element n (0-based) lists the nodes at distance n from ``start``.

    ``successors`` is an adjacency list holding the indices of each node's direct successors.
    """

    def expand_frontier(levels: Column, _: Column) -> Column:
        frontier = element_at(levels, -1)
        neighbors = flatten(
            transform(frontier, lambda node: element_at(successors, node))
        )
        extended_levels = array_append(levels, array_except(neighbors, flatten(levels)))
        return when(size(frontier) > 0, extended_levels).otherwise(levels)

    return aggregate(
        successors, array(start).cast("array<array<int>>"), expand_frontier
    )
