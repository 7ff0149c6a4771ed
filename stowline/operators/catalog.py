"""Operations on the dataset catalog: revisions and pinned dependencies between datasets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    transform,
    when,
)

from stowline.functions.text import evaluate_once
from stowline.functions.urls import parse_dataset_ref
from stowline.operators.graphs import shortest_paths
from stowline.operators.keyed import last_per_key, skew_join
from stowline.operators.ordering import with_group_row_number

REVISION_ORDER = ("committed_at", "revision_id")
SOURCE_MODES = ("pins-first", "catalog-only", "all-pins")


def latest_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return ``dataset`` and the given columns for the latest revision of each dataset."""
    required_columns = dict.fromkeys(["dataset", *REVISION_ORDER, *columns])
    latest = last_per_key(
        revisions.select(*required_columns), ["dataset"], REVISION_ORDER
    )
    return latest.select("dataset", *columns)


def parse_pins(revisions: DataFrame, host: str) -> DataFrame:
    """Explode ``pins`` into one row per pin, adding pin_no, pin, is_valid, pin_org, pin_name and pin_rev."""
    exploded = revisions.select("*", posexplode("pins").alias("pin_no", "pin")).drop(
        "pins"
    )
    parts = col("parts")
    return (
        exploded.withColumn("parts", evaluate_once(parse_dataset_ref(col("pin"), host)))
        .withColumn("is_valid", parts.isNotNull())
        .withColumns({f"pin_{part}": parts[part] for part in ("org", "name", "rev")})
        .drop("parts")
    )


def resolve_sources(
    requests: DataFrame, revisions: DataFrame, host: str, mode: str
) -> DataFrame:
    """Resolve the dataset names in each request's ``wanted`` to references, numbered in sorted order.

    ``pins-first`` prefers the request's own pins to the latest revision in the catalog,
    ``catalog-only`` ignores pins, and ``all-pins`` uses every pin and ignores the names.
    """
    if mode not in SOURCE_MODES:
        raise ValueError(f"mode must be one of {', '.join(SOURCE_MODES)}")
    requested_names = array_distinct(array_compact("wanted"))
    requests = requests.select(
        "revision_id",
        array_distinct("pins").alias("pins"),
        requested_names.alias("wanted"),
    )
    pins = parse_pins(requests, host).filter("is_valid")
    unresolved_names = col("wanted")
    if mode == "pins-first":
        pins = pins.filter(array_contains("wanted", col("pin_name")))
        pinned_names = transform(
            "pins", lambda pin: parse_dataset_ref(pin, host)["name"]
        )
        unresolved_names = coalesce(array_except("wanted", pinned_names), "wanted")
    pinned_sources = pins.select(
        "revision_id",
        col("pin_name").alias("source_name"),
        col("pin").alias("source_ref"),
        lit("pinned").alias("origin"),
    )
    unresolved_sources = requests.select(
        "revision_id", explode(unresolved_names).alias("source_name")
    )
    catalog = latest_revisions(revisions, "dataset_ref").toDF(
        "source_name", "source_ref"
    )
    catalog_sources = skew_join(
        unresolved_sources, catalog, ["source_name"], "left"
    ).withColumn(
        "origin", when(col("source_ref").isNull(), "unknown").otherwise("catalog")
    )
    sources = {
        "pins-first": pinned_sources.unionByName(catalog_sources),
        "catalog-only": catalog_sources,
        "all-pins": pinned_sources,
    }[mode]
    # Each window partition is bounded by one request's pins and wanted arrays, so it fits in a single task.
    window = Window.partitionBy("revision_id").orderBy(
        asc_nulls_last("source_ref"), "source_name"
    )
    numbered_sources = sources.withColumn("source_no", row_number().over(window))
    return numbered_sources.select(
        "revision_id", "source_no", "source_name", "source_ref", "origin"
    )


def classify_pins(revisions: DataFrame, host: str) -> DataFrame:
    """Classify each latest revision's pins as current, behind, floating or unknown_dataset, with their revision lag."""
    pins = (
        _get_current_pins(revisions, host)
        .select("dataset", "pin_name", "pin_rev")
        .distinct()
    )
    newest_first = [desc(name) for name in REVISION_ORDER]
    ranked = with_group_row_number(
        revisions.select("dataset", "rev", *REVISION_ORDER),
        ["dataset"],
        newest_first,
        "rank",
    )
    revision_lags = ranked.groupBy(
        col("dataset").alias("pin_name"), col("rev").alias("pin_rev")
    ).agg((F.min("rank") - 1).alias("revisions_behind"))
    lag = col("revisions_behind")
    pin_state = (
        when(~col("in_catalog"), "unknown_dataset")
        .when(lag.isNull(), "floating")
        .when(lag == 0, "current")
        .otherwise("behind")
    )
    pins = skew_join(
        _with_catalog_flag(pins, "pin_name", revisions),
        revision_lags,
        ["pin_name", "pin_rev"],
        "left",
    )
    return pins.select(
        "dataset", "pin_name", "pin_rev", pin_state.alias("pin_state"), lag
    )


def compute_dependency_closure(revisions: DataFrame, host: str) -> DataFrame:
    """Return each dataset's transitive dependencies through its current pins, with the shortest distance to each."""
    edges = (
        _get_current_pins(revisions, host)
        .select("dataset", "pin_name")
        .toDF("source", "target")
    )
    dependencies = shortest_paths(edges).toDF("dataset", "needed_dataset", "distance")
    return _with_catalog_flag(dependencies, "needed_dataset", revisions)


def _get_current_pins(revisions: DataFrame, host: str) -> DataFrame:
    return parse_pins(latest_revisions(revisions, "pins"), host).filter("is_valid")


def _with_catalog_flag(df: DataFrame, join_key: str, revisions: DataFrame) -> DataFrame:
    catalog_datasets = revisions.select(
        col("dataset").alias(join_key), lit(True).alias("in_catalog")
    )
    return skew_join(df, catalog_datasets.distinct(), [join_key], "left").fillna(
        False, ["in_catalog"]
    )
