"""Graph algorithms over an edge table with the columns ``source`` and ``target``.

The iterative algorithms run to convergence, without a depth limit. Each iteration materializes
its result, and long chains take a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stowline.operators.keyed import group_by_hashed, skew_join, union_all
from stowline.storage.workspace import materialize, materialize_measuring


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``distance`` for every source and target connected by one or more edges.

    A node is paired with itself only if it lies on a cycle. Each iteration extends the longest
    known paths by up to ``stride`` hops. The stride doubles while the path count is small relative
    to the depth, as in chains and hierarchies. In a highly branched graph it stays short, because
    long strides would generate many duplicates of each pair.
    """
    new_paths = (
        edges.select("source", "target").distinct().withColumn("distance", lit(1))
    )
    path_batches = []
    path_counts = []
    depth = 1
    stride = 1
    while True:
        new_paths, metrics = materialize_measuring(
            new_paths, size=F.count("*"), longest=F.max("distance")
        )
        path_batches.append(new_paths)
        path_counts.append(metrics["size"])
        known_paths = union_all(path_batches)
        if metrics["longest"] != depth:
            return known_paths
        if sum(path_counts) <= 4 * depth * path_counts[0]:
            stride = depth
        prefixes = new_paths.filter(col("distance") == depth).select(
            "source", col("target").alias("via")
        )
        suffixes = known_paths.filter(col("distance") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended_paths = skew_join(prefixes, suffixes, ["via"]).select(
            "source", "target", (col("distance") + depth).alias("distance")
        )
        new_paths = (
            known_paths.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
            .filter(col("distance") > depth)
        )
        depth += stride


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the minimum node in it) and the component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into
    nearby nodes with a lower hash, so the graph shrinks by a constant factor regardless of its
    topology, and fully contracted components drop out.
    """
    remaining_edges = materialize(_to_undirected(edges))
    contractions = []
    for seed in count():
        representatives = materialize(_select_representatives(remaining_edges, seed))
        contractions.append(representatives)
        for endpoint in ("source", "target"):
            remaining_edges = (
                skew_join(
                    remaining_edges,
                    representatives.toDF(endpoint, "leader"),
                    [endpoint],
                )
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        remaining_edges = _to_undirected(
            remaining_edges.filter(col("source") != col("target"))
        )
        remaining_edges, metrics = materialize_measuring(
            remaining_edges, size=F.count("*")
        )
        if not metrics["size"]:
            break
    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined = skew_join(
            contraction, labels.toDF("leader", "last_leader"), ["leader"], "left"
        )
        labels = joined.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, ["leader"]).drop("leader")


def triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once, as the sorted array ``nodes``.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree at
    sqrt(2 * edge count), so a high-degree node's neighbours are never collected or paired.
    """
    undirected = materialize(
        _to_undirected(edges).filter(col("source") != col("target"))
    )
    degrees = (
        undirected.select(_explode_endpoints().alias("node")).groupBy("node").count()
    )
    for endpoint in ("source", "target"):
        undirected = skew_join(
            undirected, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    is_forward = col("source_degree") <= col("target_degree")
    directed = undirected.select(
        when(is_forward, col("source")).otherwise(col("target")).alias("source"),
        when(is_forward, col("target")).otherwise(col("source")).alias("target"),
    )
    successors = materialize(
        directed.groupBy("source").agg(collect_list("target").alias("successors"))
    )
    candidate_edges = successors.filter(size("successors") > 1).withColumn(
        "target", explode("successors")
    )
    closed_triplets = skew_join(
        candidate_edges, successors.toDF("target", "onward"), ["target"]
    ).withColumn("third", explode(array_intersect("successors", "onward")))
    return closed_triplets.select(
        sort_array(array("source", "target", "third")).alias("nodes")
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours, then apply one pointer jump."""

    def hash_sort_key(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("hash"), col(col_name).alias("node")
        )

    candidates = edges.select(
        least(hash_sort_key("source"), hash_sort_key("target")).alias("offer"),
        _explode_endpoints().alias("node"),
    )
    parents = (
        group_by_hashed(candidates, ["node"])
        .agg(F.min("offer")["node"].alias("pick"))
        .drop("key_hash")
    )
    return skew_join(parents, parents.toDF("pick", "leader"), ["pick"]).drop("pick")


def _explode_endpoints() -> Column:
    return explode(array("source", "target"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ).distinct()
