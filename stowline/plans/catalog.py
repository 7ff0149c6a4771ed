"""Queries on the references between datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.functions.text import evaluate_once
from stowline.functions.urls import canonical_urls, parse_repo_link
from stowline.jobs.manifests import resolve_source_datasets
from stowline.operators import catalog
from stowline.plans import site
from stowline.sources.tables import DATASET_REVISIONS
from stowline.storage.workspace import work_folder


def source_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each revision's requested sources from its pins, falling back to the catalog."""
    revisions = DATASET_REVISIONS.read(spark, data_dir)
    return resolve_source_datasets(
        revisions, work_folder(spark, "sources"), host=site.CODE_HOST, pins_first=True
    ).rows


def dataset_ref_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pinned reference and parse it into organisation, name and rev."""
    revisions = DATASET_REVISIONS.read(spark, data_dir).select("revision_id", "pins")
    return catalog.parse_pins(revisions, site.CODE_HOST).drop("pin")


def repo_url_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each revision's repository URL into its components and canonical URLs."""
    parsed = evaluate_once(parse_repo_link(col("repo_url"), site.CODE_HOST))
    links = DATASET_REVISIONS.read(spark, data_dir).withColumn("link", parsed)
    link = col("link")
    return links.select(
        "revision_id",
        link.isNotNull().alias("is_valid"),
        link["owner"].alias("repo_owner"),
        link["repo"].alias("repo_name"),
        link["ref"].alias("url_ref"),
        link["path"].alias("url_path"),
        *(
            url.alias(name)
            for name, url in canonical_urls(link, site.CODE_HOST).items()
        ),
    )


def outdated_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dataset's pins to identify dependencies on outdated or unknown revisions."""
    return catalog.classify_pins(
        DATASET_REVISIONS.read(spark, data_dir), site.CODE_HOST
    )


def dataset_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of each dataset."""
    return catalog.compute_dependency_closure(
        DATASET_REVISIONS.read(spark, data_dir), site.CODE_HOST
    )
