"""Queries on bucket inventories and the transfers between them."""

from pyspark.sql import DataFrame, SparkSession

from stowline.jobs import transfers as transfer_jobs
from stowline.operators import transfers
from stowline.operators.snapshots import list_level
from stowline.plans import site
from stowline.plans.inputs import inventory
from stowline.sources.tables import BUCKET_OBJECTS
from stowline.storage.workspace import work_folder

_SYNC_RULES = ("- *.tmp", "- /tmp/**", "- /**/scratch/**")
_PUBLISHING_RULES = (
    "- *.tmp",
    "- scratch/**",
    "+ /files/md5/**",
    "+ /exports/**.{nt,nt.gz,ttl,hdt}",
    "- /exports/**",
)


def remote_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checksum-based sync plan from the vault to the mirror, excluding temporary files from the sync."""
    options = transfers.TransferOptions(rules=_SYNC_RULES, checksum=True)
    plan = transfer_jobs.sync(
        *_read_vault_and_mirror(spark, data_dir),
        work_folder(spark, "sync"),
        options=options
    ).rows
    actions = plan.select(
        "object_key", "action", transfers.transferred_bytes().alias("transfer_bytes")
    )
    return actions.withColumnRenamed("action", "sync_action")


def remote_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects copied incrementally from the vault to the mirror, based on size and modification time."""
    plan = transfer_jobs.copy(
        *_read_vault_and_mirror(spark, data_dir), work_folder(spark, "copy")
    ).rows
    return transfers.get_transferred_objects(plan).drop("checksum")


def remote_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's action and resulting mirror state for a full move from the vault to the mirror."""
    plan = transfer_jobs.copy(
        *_read_vault_and_mirror(spark, data_dir), work_folder(spark, "move"), move=True
    ).rows
    return transfers.get_move_outcomes(plan)


def transfer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, differing and missing objects between the vault and the mirror per top-level folder."""
    return transfer_jobs.check(
        *_read_vault_and_mirror(spark, data_dir), work_folder(spark, "check")
    ).rows


def transfer_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching publishing rule for each vault key and whether the key is included."""
    keys = inventory(spark, data_dir, site.VAULT_BUCKET).select("object_key").distinct()
    return transfers.apply_filter_rules(keys, _PUBLISHING_RULES)


def remote_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recursive object count and total bytes per bucket and folder."""
    return transfers.compute_folder_sizes(BUCKET_OBJECTS.read(spark, data_dir))


def remote_top_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level objects and folders in each bucket."""
    objects = BUCKET_OBJECTS.read(spark, data_dir).select(
        "bucket_name", "object_key", "size_bytes"
    )
    return list_level(objects.distinct(), ["bucket_name"], "object_key")


def object_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of object size per bucket and top-level folder."""
    return transfers.estimate_size_quantiles(BUCKET_OBJECTS.read(spark, data_dir))


def _read_vault_and_mirror(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inventory(spark, data_dir, site.VAULT_BUCKET), inventory(
        spark, data_dir, site.MIRROR_BUCKET
    )
