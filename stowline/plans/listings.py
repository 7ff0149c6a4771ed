"""Queries on directory listings."""

from pyspark.sql import DataFrame, SparkSession

from stowline.jobs.manifests import index_listings, scan_listings
from stowline.operators import listings
from stowline.sources.listings import entries, parse_listings
from stowline.sources.tables import DIR_LISTINGS
from stowline.storage.workspace import work_folder


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry of every readable listing."""
    return scan_listings(
        DIR_LISTINGS.read_for_parsing(spark, data_dir), work_folder(spark, "listings")
    ).rows


def listing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's file count and total declared size in bytes."""
    return listings.compute_listing_totals(_read_parsed_listings(spark, data_dir))


def listing_rdf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing entries for uncompressed RDF files."""
    return listings.find_files(
        entries(_read_parsed_listings(spark, data_dir)), listings.RDF_FILE_PATTERN
    )


def listing_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ``README.txt`` entry in each listing."""
    return listings.find_file_by_path(
        entries(_read_parsed_listings(spark, data_dir)), "README.txt"
    )


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all listings and report whether each subdirectory link resolves to a readable listing."""
    return index_listings(
        DIR_LISTINGS.read_for_parsing(spark, data_dir),
        work_folder(spark, "listing-index"),
    ).rows


def _read_parsed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listings(DIR_LISTINGS.read_for_parsing(spark, data_dir))
