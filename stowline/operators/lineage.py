"""Pipeline stages in parsed lock files, and the lineage between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stowline.functions.paths import clean_path, enclosing_folders
from stowline.functions.small_graphs import bfs_levels
from stowline.sources.locks import item_hash, stage_inputs
from stowline.storage.workspace import materialize


def describe_stages(locks: DataFrame) -> DataFrame:
    """Return each stage's run settings and output storage. ``locks`` must be parsed with details."""
    outputs = col("outs.storage")
    return locks.select("revision_id", inline("stages")).select(
        "revision_id",
        "stage",
        col("settings.cmd").alias("command"),
        col("settings.wdir").alias("working_dir"),
        coalesce("settings.frozen", lit(False)).alias("is_frozen"),
        size(
            F.filter(outputs, lambda output: ~output["cache"] | ~output["push"])
        ).alias("unstored_outputs"),
        sort_array(array_distinct(array_compact(outputs["remote"]))).alias("remotes"),
    )


def build_lineage_edges(locks: DataFrame) -> DataFrame:
    """Pair each stage's distinct input paths with its distinct output paths, without normalizing them."""
    stages = locks.select("revision_id", inline("stages"))
    return (
        stages.withColumn("out_paths", array_distinct("outs.path"))
        .withColumn("dep_path", explode(array_distinct("deps.path")))
        .select(
            "revision_id", "stage", "dep_path", explode("out_paths").alias("out_path")
        )
    )


def find_stages_to_rerun(locks: DataFrame) -> DataFrame:
    """Return stale stages and all stages downstream, with their ``distance`` from the nearest stale stage.

    A stage is stale if an input's hash differs from that of another stage's output with the
    same path. It depends on a stage if an input is, or is nested under, one of that stage's outputs.
    """
    exploded_stages = materialize(_explode_stages(locks))
    dependencies = _build_stage_dependencies(exploded_stages).drop("stage")
    # A lock's stage graph is no larger than the lock itself, so it can be traversed within a single row.
    stages = (
        exploded_stages.select(
            "revision_id", (col("no") + 1).alias("writer"), "step.stage"
        )
        .join(dependencies, ["revision_id", "writer"], "left")
        .groupBy("revision_id", "writer", "stage")
        .agg(
            collect_set("reader").alias("readers"),
            collect_set(when(col("is_stale"), col("reader"))).alias("stale_readers"),
        )
    )
    node = struct("writer", "stage", "readers", "stale_readers")
    graphs = stages.groupBy("revision_id").agg(
        sort_array(collect_list(node)).alias("nodes")
    )
    stale_nodes = array_distinct(flatten("nodes.stale_readers"))
    levels = graphs.select(
        "revision_id",
        col("nodes.stage").alias("names"),
        posexplode(bfs_levels(col("nodes.readers"), stale_nodes)).alias(
            "distance", "level"
        ),
    )
    stage_names = transform("level", lambda position: element_at("names", position))
    return levels.select("revision_id", explode(stage_names).alias("stage"), "distance")


def outside_inputs(locks: DataFrame) -> DataFrame:
    """Return external inputs: rows of :func:`stage_inputs` not equal to or nested under another stage's output."""
    internal_inputs = _build_stage_dependencies(_explode_stages(locks)).select(
        "revision_id", "stage", "dep_no"
    )
    return stage_inputs(locks).join(
        internal_inputs, internal_inputs.columns, "left_anti"
    )


def trace_output_sources(locks: DataFrame, external_inputs: DataFrame) -> DataFrame:
    """Pair each output path with the paths of the ``external_inputs`` that it transitively depends on.

    ``distance`` is the minimum number of hops between stages, and ``source_hash`` the minimum of those inputs' hashes.
    """
    exploded_stages = _explode_stages(locks)
    stages = exploded_stages.select(
        "revision_id", (col("no") + 1).alias("reader"), "step.stage", "step.outs.path"
    )
    producers = (
        _build_stage_dependencies(exploded_stages)
        .groupBy("revision_id", "reader")
        .agg(collect_set("writer").alias("writers"))
    )
    node = struct(
        "reader", "stage", "path", coalesce("writers", array()).alias("writers")
    )
    graphs = (
        stages.join(producers, ["revision_id", "reader"], "left")
        .groupBy("revision_id")
        .agg(sort_array(collect_list(node)).alias("nodes"))
    )

    def traverse_upstream(start_node: Column) -> Column:
        levels = bfs_levels(col("nodes.writers"), array(start_node["reader"]))
        stage_names = transform(
            levels,
            lambda level: transform(
                level, lambda position: element_at("nodes", position)["stage"]
            ),
        )
        return struct(
            array_distinct(start_node["path"]).alias("out_paths"),
            stage_names.alias("levels"),
        )

    upstream_stages = (
        graphs.select("revision_id", inline(transform("nodes", traverse_upstream)))
        .select(
            "revision_id", "out_paths", posexplode("levels").alias("distance", "level")
        )
        .withColumn("stage", explode("level"))
    )
    return (
        upstream_stages.join(
            external_inputs.select("revision_id", "stage", "dep_path", "dep_hash"),
            ["revision_id", "stage"],
        )
        .withColumn("out_path", explode("out_paths"))
        .groupBy("revision_id", "out_path", col("dep_path").alias("source_path"))
        .agg(
            F.min("dep_hash").alias("source_hash"), F.min("distance").alias("distance")
        )
    )


def _explode_stages(locks: DataFrame) -> DataFrame:
    return locks.select("revision_id", posexplode("stages").alias("no", "step"))


def _build_stage_dependencies(stages: DataFrame) -> DataFrame:
    """Build writer-to-reader edges between stages. Inputs are exploded by enclosing folder to allow an equi-join."""

    def explode_items(field: str, role: str) -> DataFrame:
        return stages.select(
            "*", posexplode(f"step.{field}").alias("item_no", "item")
        ).select(
            "revision_id",
            "step.stage",
            "item_no",
            (col("no") + 1).alias(role),
            concat(clean_path(col("item.path")), lit("/")).alias("path"),
            item_hash(col("item")).alias(f"{role}_hash"),
        )

    inputs = explode_items("deps", "reader").withColumn(
        "folder", explode(enclosing_folders(col("path")))
    )
    outputs = (
        explode_items("outs", "writer")
        .drop("stage", "item_no")
        .withColumnRenamed("path", "folder")
    )
    is_stale = (col("path") == col("folder")) & (
        col("reader_hash") != col("writer_hash")
    )
    return (
        inputs.join(outputs, ["revision_id", "folder"])
        .filter(col("reader") != col("writer"))
        .withColumnRenamed("item_no", "dep_no")
        .select(
            "revision_id",
            "writer",
            "reader",
            "stage",
            "dep_no",
            is_stale.alias("is_stale"),
        )
    )
