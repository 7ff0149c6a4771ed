"""Expand stage outputs into files by recursively replacing directories with their listings."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    when,
)

from stowline.functions.content import is_directory
from stowline.functions.paths import clean_path
from stowline.operators.keyed import fan_out_join, skew_join, union_all
from stowline.sources.locks import stage_outputs
from stowline.storage.listing_index import ListingIndex, RawListings
from stowline.storage.parallel import run_concurrently
from stowline.storage.workspace import materialize, materialize_measuring

_LEVELS_PER_ITERATION = 7

NamePredicate = Callable[[Column], Column]


@dataclass(frozen=True)
class DirectoryExpansion:
    """Parsed locks, the parsed ``listings`` of at least all reachable directories, and their ``subfolders``.

    Files far outnumber directories, so they are never materialized. They are derived from a single
    join of ``folders`` with ``listings``, and totals can be pre-aggregated per listing before that join.
    """

    locks: DataFrame
    listings: DataFrame
    subfolders: DataFrame

    @cached_property
    def walks(self) -> DataFrame:
        """Every directory at or under each distinct ``out_hash``: dir_hash, relative path ``below`` and is_cycle."""
        paths = _get_root_directories(self.locks).selectExpr(
            "dir_hash AS out_hash",
            "dir_hash",
            "CAST(NULL AS STRING) AS below",
            "false AS is_cycle",
            "array(dir_hash) AS trail",
            "true AS is_open",
        )
        # An extra edge with a null entry preserves a directory's own row alongside those of its subfolders.
        edges = self.subfolders.unionByName(
            self.subfolders.select("dir_hash").distinct(), allowMissingColumns=True
        )
        edges = edges.withColumnRenamed("dir_hash", "parent")
        finished = []
        while True:
            for _ in range(_LEVELS_PER_ITERATION):
                paths = _expand_next_level(paths, edges)
            paths, metrics = materialize_measuring(paths, open=count_if("is_open"))
            finished.append(paths.filter(~col("is_open")).drop("trail", "is_open"))
            if not metrics["open"]:
                return union_all(finished)
            paths = paths.filter("is_open")

    @cached_property
    def folders(self) -> DataFrame:
        """One row per directory at or under each output: the output's columns, dir_hash, dir_path and is_cycle."""
        output_dirs = skew_join(self.outputs(), self.walks, ["out_hash"])
        return materialize(
            output_dirs.withColumn(
                "dir_path", concat_ws("/", "out_path", "below")
            ).drop("below")
        )

    @cached_property
    def reached_listings(self) -> DataFrame:
        """The ``listings`` reachable from the locks. Each directory is visited once, even if many paths lead to it."""
        reachable = _reached(
            self.locks,
            lambda hashes: skew_join(
                self.subfolders, hashes, ["dir_hash"], "left_semi"
            ),
        )
        return skew_join(self.listings, reachable, ["dir_hash"], "left_semi")

    def outputs(self) -> DataFrame:
        """Return the unexpanded outputs of the readable locks."""
        return stage_outputs(self.locks)

    def open_folders(self) -> DataFrame:
        """Return the directories, excluding those that close a cycle."""
        return self.folders.filter(~col("is_cycle")).drop("is_cycle")

    def direct_files(self) -> DataFrame:
        """Return the outputs that are files themselves, with a ``file_hash`` column."""
        outputs = self.outputs().withColumn("file_hash", col("out_hash"))
        return outputs.filter(_is_file(col("file_hash")))

    def listed_files(self) -> DataFrame:
        """Return dir_hash, relpath and file_hash for each listing entry that is a file."""
        files = self.listings.filter(_is_file(col("entry_hash")))
        return files.select("dir_hash", "relpath", col("entry_hash").alias("file_hash"))

    def files(
        self,
        by_hash: Callable[[DataFrame], DataFrame] = lambda files: files,
        named: NamePredicate | None = None,
    ) -> DataFrame:
        """Return one row per reachable file: its output's columns, the normalized file_path and file_hash.

        ``by_hash`` may filter files or add columns based on ``file_hash``, and ``named`` is a predicate on the
        last segment of a normalized path. Both are applied once per listing, before it fans out to its revisions.
        """
        direct = by_hash(self.direct_files()).withColumn("file_path", col("out_path"))
        entries = self.listed_files()
        if named:
            # An entry with an empty relative path takes its directory's name, so it is filtered after the join.
            relpath = coalesce(clean_path(col("relpath")), lit(""))
            entries = entries.filter(named(relpath) | (relpath == ""))
        listed = fan_out_join(self.open_folders(), by_hash(entries), ["dir_hash"])
        nested = listed.withColumn("file_path", _entry_path()).select(direct.columns)
        files = direct.unionByName(nested).withColumn(
            "file_path", clean_path(col("file_path"))
        )
        return files.filter(named(col("file_path"))) if named else files

    def hash_uses(self, group_col: str) -> DataFrame:
        """Count references to each file_hash per ``group_col``. Repeated directories are counted, not re-expanded."""
        dir_counts = (
            self.open_folders()
            .groupBy(group_col, "dir_hash")
            .agg(count("*").alias("uses"))
        )
        nested = fan_out_join(dir_counts, self.listed_files(), ["dir_hash"]).select(
            group_col, "file_hash", "uses"
        )
        combined = nested.union(
            self.direct_files().select(group_col, "file_hash", lit(1))
        )
        return combined.groupBy(group_col, "file_hash").agg(F.sum("uses").alias("uses"))

    def faults(self) -> DataFrame:
        """Return the items that could not be expanded into files, with the reason in ``problem``."""

        def to_fault_rows(
            df: DataFrame, path: Column, hash_col: str, problem: Column
        ) -> DataFrame:
            return df.select(
                "revision_id",
                "stage",
                clean_path(path).alias("item_path"),
                col(hash_col).alias("item_hash"),
                problem.alias("problem"),
            )

        unhashed_outputs = self.outputs().filter(col("out_hash").isNull())
        unhashed_entries = self.listings.filter(
            col("entry_no").isNotNull() & col("entry_hash").isNull()
        )
        unhashed_entries = skew_join(
            self.open_folders(), unhashed_entries, ["dir_hash"]
        )
        folders = skew_join(self.folders, self.listing_states(), ["dir_hash"], "left")
        folder_problem = (
            when(col("is_cycle"), "cycle")
            .when(col("is_readable").isNull(), "no_listing")
            .when(~col("is_readable"), "unreadable_listing")
        )
        item_faults = union_all(
            [
                to_fault_rows(
                    unhashed_outputs, col("out_path"), "out_hash", lit("no_hash")
                ),
                to_fault_rows(
                    unhashed_entries, _entry_path(), "entry_hash", lit("no_hash")
                ),
                to_fault_rows(
                    folders, col("dir_path"), "dir_hash", folder_problem
                ).dropna(subset="problem"),
            ]
        )
        unreadable_locks = self.locks.filter(col("stages").isNull()).select(
            "revision_id", lit("unreadable_lock").alias("problem")
        )
        return item_faults.unionByName(unreadable_locks, allowMissingColumns=True)

    def listing_states(self) -> DataFrame:
        """Return one (dir_hash, is_readable) row per parsed listing."""
        first_rows = self.listings.filter(coalesce("entry_no", lit(0)) == 0)
        return first_rows.select("dir_hash", "is_readable")


def expand_directories(
    locks: DataFrame,
    listings: RawListings,
    index_path: str | None = None,
    reached_only: bool = False,
) -> DirectoryExpansion:
    """Recursively expand the directory outputs of parsed locks using the raw listings.

    The listings are parsed into the :class:`ListingIndex` at ``index_path`` (a scratch table by default),
    unless an earlier run already indexed them. For a small number of locks, ``reached_only`` parses and reads
    only the reachable listings, one level at a time. Columns of ``locks`` other than the lock itself are
    propagated to every file.
    """
    spark = locks.sparkSession
    index = ListingIndex(spark, index_path)
    if not reached_only:
        locks, _ = run_concurrently(
            spark, lambda: materialize(locks), lambda: index.add(listings)
        )
        return DirectoryExpansion(locks, index.listings(), index.subfolders())

    def load_subfolders(hashes: DataFrame) -> DataFrame:
        index.add(listings, hashes)
        return index.subfolders(hashes)

    locks = materialize(locks)
    reachable = _reached(locks, load_subfolders)
    return DirectoryExpansion(
        locks,
        materialize(index.listings(reachable)),
        materialize(index.subfolders(reachable)),
    )


def _reached(
    locks: DataFrame, get_subfolders: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    visited = frontier = materialize(_get_root_directories(locks))
    while True:
        children = (
            get_subfolders(frontier)
            .select(col("entry_hash").alias("dir_hash"))
            .distinct()
        )
        frontier, metrics = materialize_measuring(
            children.join(visited, "dir_hash", "left_anti"), folders=count("*")
        )
        if not metrics["folders"]:
            return visited
        visited = visited.union(frontier)


def _expand_next_level(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Mark each open path as finished and add a path per subfolder, left open unless it forms a cycle."""
    return paths.join(edges, expr("is_open AND dir_hash = parent"), "left").selectExpr(
        "out_hash",
        "coalesce(entry_hash, dir_hash) AS dir_hash",
        "if(entry_hash IS NULL, below, concat_ws('/', below, relpath)) AS below",
        "coalesce(array_contains(trail, entry_hash), is_cycle) AS is_cycle",
        "if(entry_hash IS NULL, NULL, concat(trail, array(entry_hash))) AS trail",
        "coalesce(NOT array_contains(trail, entry_hash), false) AS is_open",
    )


def _get_root_directories(locks: DataFrame) -> DataFrame:
    hashes = stage_outputs(locks).select(col("out_hash").alias("dir_hash"))
    return hashes.filter(is_directory(col("dir_hash"))).distinct()


def _is_file(content_hash: Column) -> Column:
    return content_hash.isNotNull() & ~is_directory(content_hash)


def _entry_path() -> Column:
    return concat_ws("/", "dir_path", "relpath")
