"""Parse dataset references and repository URLs for a Git host. Matching is case-sensitive and input is not trimmed."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from stowline.functions.text import regexp_extract_or_null

DEFAULT_REV = "main"


def dataset_ref_pattern(host: str) -> str:
    """Build a regex for ``https://HOST/ORG/NAME[#REV]`` that is valid in both Java and Python."""
    return rf"https://{re.escape(host)}/([^/]+)/([^#]+)(?:#((?s:.*)))?"


def parse_dataset_ref(ref: Column, host: str) -> Column:
    """Parse a reference into a struct of ``org``, ``name`` and ``rev`` (default ``main``), or null if malformed."""
    pattern = rf"\A{dataset_ref_pattern(host)}\z"
    parsed_ref = struct(
        regexp_extract(ref, pattern, 1).alias("org"),
        regexp_extract(ref, pattern, 2).alias("name"),
        coalesce(regexp_extract_or_null(ref, pattern, 3), lit(DEFAULT_REV)).alias(
            "rev"
        ),
    )
    return when(ref.rlike(pattern), parsed_ref)


def parse_repo_link(url: Column, host: str) -> Column:
    """Parse a repository URL into a struct of ``owner``, ``repo``, ``ref`` and ``path``, or null for other URLs.

    Supports HTTP(S), scp-style and ``git://`` URLs. Only HTTP(S) URLs can point to a tree,
    file, commit or tag.
    """
    escaped_host = re.escape(host)
    web_prefix = rf"https?://{escaped_host}/"
    git_prefix = rf"(?:git@{escaped_host}:|git://{escaped_host}/)(?=[^/]+/[^/]+\z)"
    repo_pattern = (
        rf"(?s)\A(?:{web_prefix}|{git_prefix})([^/]+)/([^/]+?)(?:\.git)?(?:/|\z)"
    )
    tree_pattern = repo_pattern + r"(?:tree|blob)/([^/]+)"
    path_pattern = tree_pattern + r"/(.*)"
    parsed_url = struct(
        regexp_extract(url, repo_pattern, 1).alias("owner"),
        regexp_extract(url, repo_pattern, 2).alias("repo"),
        coalesce(
            regexp_extract_or_null(url, tree_pattern, 3),
            regexp_extract_or_null(url, repo_pattern + r"commit/([0-9a-f]+)\z", 3),
            regexp_extract_or_null(
                url, repo_pattern + r"(?:releases/tag|tags)/(.+)", 3
            ),
        ).alias("ref"),
        when(url.rlike(path_pattern), regexp_extract(url, path_pattern, 4)).alias(
            "path"
        ),
    )
    return when(url.rlike(repo_pattern), parsed_url)


def canonical_urls(
    parsed_url: Column, host: str, protocol: str = "https"
) -> dict[str, Column]:
    """Build the clone, web, API and raw-file URLs from a struct returned by :func:`parse_repo_link`.

    ``protocol`` selects the clone URL format: https, ssh or git.
    """
    clone_prefixes = {
        "https": f"https://{host}/",
        "ssh": f"git@{host}:",
        "git": f"git://{host}/",
    }
    if protocol not in clone_prefixes:
        raise ValueError(f"protocol must be one of {', '.join(clone_prefixes)}")
    slash = lit("/")
    slug = concat(parsed_url["owner"], slash, parsed_url["repo"])
    repo_url = concat(lit(f"https://{host}/"), slug)
    path = nullif(parsed_url["path"], lit(""))
    tree_url = concat(repo_url, lit("/tree/"), parsed_url["ref"])
    return {
        "clone_url": concat(lit(clone_prefixes[protocol]), slug, lit(".git")),
        "web_url": coalesce(concat(tree_url, slash, path), tree_url, repo_url),
        "api_url": concat(lit(f"https://api.{host}/repos/"), slug),
        "raw_url": concat(
            lit(f"https://raw.{host}/"), slug, slash, parsed_url["ref"], slash, path
        ),
    }
