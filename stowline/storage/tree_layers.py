"""Store trees as delta layers over a full snapshot, so small changes to large trees are cheap to write.

Layers are cumulative: a commit's layer includes its parent's edits and shares the same base snapshot (its root).
Reading a tree therefore takes two joins regardless of history depth. Saving a full snapshot starts a new chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get

from stowline.operators.keyed import fan_out_join, skew_join
from stowline.sources.tables import REPO_OBJECTS
from stowline.storage.saved_tables import SavedTables

_ROOTS, _EDITS = "layer_roots", "layer_edits"
LAYER_SCHEMAS = {
    _ROOTS: "commit_id string, root_id string",
    _EDITS: f"{REPO_OBJECTS.schema}, deleted boolean",
}

_OBJECT_KEY = ["commit_id", "object_path"]


def add_layers(saved: SavedTables, commits: DataFrame, edits: DataFrame) -> DataFrame:
    """Save the tree of each commit (commit_id, parents) as ``edits`` relative to its first parent's tree.

    Edits are object rows with a ``deleted`` flag, at most one per commit and path. Returns the written edits.
    """
    has_layers = _ROOTS in saved
    roots, parent_edits = (
        _read(saved, name).withColumnRenamed("commit_id", "parent_id")
        for name in (_ROOTS, _EDITS)
    )
    children = commits.select("commit_id", get("parents", 0).alias("parent_id"))
    with_roots = skew_join(children, roots, ["parent_id"], "left")
    children = saved.append(
        _ROOTS, with_roots.withColumn("root_id", coalesce("root_id", "parent_id"))
    )
    edits = saved.append(_EDITS, edits)
    if has_layers:
        inherited_edits = fan_out_join(
            children.drop("root_id"), parent_edits, ["parent_id"]
        ).drop("parent_id")
        saved.append(_EDITS, _exclude_edited_objects(inherited_edits, edits))
    return edits


def apply_layers(saved: SavedTables, snapshots: DataFrame) -> DataFrame:
    """Return the objects in the full snapshots and in every tree stored as a layer over them."""
    if _ROOTS not in saved:
        return snapshots
    edits = _read(saved, _EDITS)
    base_objects = fan_out_join(
        _read(saved, _ROOTS),
        snapshots.withColumnRenamed("commit_id", "root_id"),
        ["root_id"],
    )
    layered_objects = _exclude_edited_objects(
        base_objects.drop("root_id"), edits
    ).unionByName(edits.filter(~col("deleted")).drop("deleted"))
    return snapshots.unionByName(layered_objects)


def _read(saved: SavedTables, name: str) -> DataFrame:
    return saved.read(name, LAYER_SCHEMAS[name])


def _exclude_edited_objects(objects: DataFrame, edits: DataFrame) -> DataFrame:
    return skew_join(objects, edits.select(_OBJECT_KEY), _OBJECT_KEY, "left_anti")
