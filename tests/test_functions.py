"""Unit tests for column functions."""

import json

import pytest
from pyspark.sql.functions import lit

from stowline.functions import content, file_types, loads, paths, terms, urls
from stowline.functions.filter_rules import first_matching_rule, rule_includes
from stowline.functions.sizes import size_text
from stowline.functions.small_graphs import bfs_levels
from tests.support import evaluate_column_function

HOST = "code.example"
MD5 = "0123456789abcdef0123456789abcdef"

TEXT_CASES = [
    (paths.clean_path, {"/a//b/": "a/b", "a/./../b": "a/./../b", "": "", "//": ""}),
    (paths.base_name, {"a/b.txt": "b.txt", "a/": "a", "/": None}),
    (paths.dir_name, {"a/b/c": "a/b", "c": "", "": ""}),
    (
        paths.extension,
        {
            "data.tar.gz": "gz",
            ".hidden": "hidden",
            "none": None,
            "dot.": None,
            "v1.2/x": None,
        },
    ),
    (paths.top_folder, {"a/b/c": "a/", "a": "", "/a": "/"}),
    (paths.parent_folder, {"a/b/c": "a/b/", "a/": "a/", "a": ""}),
    (
        paths.enclosing_folders,
        {"a//b": ["", "a/", "a//"], "a": [""], "/": ["", "/"], "": [""]},
    ),
    (
        content.content_key,
        {"abcdef": "files/md5/ab/cdef", "12": "files/md5/12/", "": None, None: None},
    ),
    (content.is_directory, {"ab.dir": True, "ab": False, "ab.DIR": False, None: False}),
    (
        content.key_hash,
        {
            f"files/md5/01/{MD5[2:]}.dir": f"{MD5}.dir",
            f"files/md5/01/{MD5[2:]}\n": None,
        },
    ),
    (
        file_types.file_type,
        {
            "A.TTL.BZ2": "Turtle",
            "a.tar.xz": "TAR.XZ",
            "a.parquet.gz": "Other",
            "a.cſv": "Other",
        },
    ),
    (
        file_types.loader_format,
        {"a.xml.zip": "rdfxml", "a.hdt.gz": "unsupported", "a.ttl.gz.gz": "ntriples"},
    ),
    (
        file_types.known_rdf_format,
        {"a.nq.xz": "nquads", "a.xml": None, "a.nt.zip": None},
    ),
    (
        loads.job_status,
        {
            "LOAD_IN_QUEUE": "queued",
            "LOAD_CANCELLED": "LOAD_CANCELLED",
            None: "UNKNOWN",
        },
    ),
    (
        loads.status_lifetime,
        {
            "LOAD_COMPLETED": None,
            "X_FAILED_Y": None,
            "LOAD_IN_QUEUE": 60,
            "failed": 300,
        },
    ),
    (
        terms.term_value,
        {
            "<a>": "a",
            "_:b": "b",
            '"x"@en': "x",
            r'"\\n\n\u00e9\ud800"^^<t>': "\\n\né\ufffd",
        },
    ),
    (terms.language, {'"a@b"@en-GB': "en-GB", '"a@b"': None, "<a@b>": None}),
    (terms.datatype, {'"1"^^<t>': "t", '"^^<t>"': None}),
    (terms.literal, {'say "a\\b"\n': r'"say \"a\\b\"\n"'}),
]


@pytest.mark.parametrize(
    ("function", "cases"),
    TEXT_CASES,
    ids=[function.__name__ for function, _ in TEXT_CASES],
)
def test_text_function(spark, function, cases):
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_size_text_rounds_half_to_even_and_caps_unit_at_terabytes(spark):
    cases = {
        0: "0.0 B",
        1024: "1024.0 B",
        1025: "1.0 KB",
        1280: "1.2 KB",
        1792: "1.8 KB",
        2**20: "1024.0 KB",
    }
    cases |= {2**40 + 2**38 + 1: "1.3 TB", 2**60: "1048576.0 TB"}
    assert evaluate_column_function(spark, size_text, cases, "bigint") == list(
        cases.values()
    )


def test_effective_hash_precedence(spark):
    cases = {
        ("md5", "m", "c", "e"): "m",
        ("md5", None, "c", "e"): None,
        ("h", "m", "c", "e"): "m",
        ("h", "", "c", "e"): "h",
        (None, "0", "c", "e"): "c",
        (None, None, None, "e"): "e",
    }
    actual = evaluate_column_function(
        spark,
        lambda fields: content.effective_hash(*(fields[i] for i in range(4))),
        cases,
        "array<string>",
    )
    assert actual == list(cases.values())


def test_parse_repo_link(spark):
    cases = {
        "https://code.example/o/r.git": ("o", "r", None, None),
        "http://code.example/o/r/blob/dev/a/b.txt": ("o", "r", "dev", "a/b.txt"),
        "https://code.example/o/r/tree/dev/": ("o", "r", "dev", ""),
        "https://code.example/o/r/releases/tag/v/1": ("o", "r", "v/1", None),
        "git@code.example:o/.git": ("o", ".git", None, None),
        "git://code.example/o/r/tree/dev": None,
        "https://other.example/o/r": None,
    }
    parsed = evaluate_column_function(
        spark, lambda link: urls.parse_repo_link(link, HOST), cases
    )
    assert [parts and tuple(parts.values()) for parts in parsed] == list(cases.values())


def test_staged_uri_uses_base_name_extension(spark):
    cases = {
        ("s3://b//k//1", "a.v2.nt.GZ"): "s3://stage/k/1.nt.GZ",
        ("s3://b/k", "v1.2/a.gz"): "s3://stage/k.gz",
        ("s3://b/k.bz2", "a.gz"): "s3://stage/k.bz2.gz",
        ("s3://b/k.GZ", "a.gz"): None,
        ("s3://b/k", "a.xz"): None,
        ("s3://b/", "a.gz"): None,
    }
    staged = evaluate_column_function(
        spark,
        lambda pair: loads.staged_uri(pair[0], pair[1], "s3://stage"),
        cases,
        "array<string>",
    )
    assert staged == list(cases.values())


def test_load_request_includes_loader_settings(spark):
    settings = loads.LoaderSettings(
        "role", "region", "HIGH", fail_on_error=False, single_cardinality=True
    )
    turtle_request, hdt_request = evaluate_column_function(
        spark,
        lambda rdf_format: loads.build_load_request(
            lit("s"), rdf_format, lit("g"), settings
        ),
        ["turtle", "hdt"],
    )
    assert hdt_request is None
    assert json.loads(turtle_request) == {
        "source": "s",
        "format": "turtle",
        "iamRoleArn": "role",
        "region": "region",
        "failOnError": "FALSE",
        "parallelism": "HIGH",
        "queueRequest": "FALSE",
        "updateSingleCardinalityProperties": "TRUE",
        "parserConfiguration": {"namedGraphUri": "g"},
    }


def test_unknown_parallelism_is_rejected():
    with pytest.raises(ValueError, match="parallelism"):
        loads.LoaderSettings("role", "region", "low")


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        ("*.tmp", ["a.tmp", "d/.tmp"], ["a.tmp/b", "a.TMP", "a.tmp\n"]),
        ("/top/*", ["top/a"], ["top/a/b", "x/top/a"]),
        ("logs/", ["logs/a/b", "x/logs/"], ["catalogs/a"]),
        ("a?[0-9][!x].{nt,ttl}", ["ab1y.nt", "d/ab1y.ttl"], ["a/1y.nt", "ab1x.nt"]),
        (r"a,\*+", ["a,*+"], ["a,b+"]),
    ],
)
def test_filter_patterns(spark, pattern, matching, others):
    actual = evaluate_column_function(
        spark, lambda key: first_matching_rule(key, [f"- {pattern}"]), matching + others
    )
    assert actual == [1] * len(matching) + [None] * len(others)


def test_empty_rule_list_includes_all_keys(spark):
    assert evaluate_column_function(
        spark, lambda key: rule_includes(first_matching_rule(key, []), []), ["a"]
    ) == [True]


@pytest.mark.parametrize("rule", ["*.tmp", "! a", "+ ", "+ {a", "+ }a{"])
def test_malformed_rules_are_rejected(spark, rule):
    with pytest.raises(ValueError):
        first_matching_rule(lit("key"), [rule])


def test_bfs_levels_visits_each_node_once(spark):
    (levels,) = evaluate_column_function(
        spark,
        lambda graph: bfs_levels(graph, lit([1])),
        [[[2, 3], [4], [4], [1], [1]]],
        "array<array<int>>",
    )
    assert [level for level in levels if level] == [[1], [2, 3], [4]]


@pytest.mark.parametrize(
    ("protocol", "start"), [("ssh", f"git@{HOST}:"), ("git", f"git://{HOST}/")]
)
def test_clone_url_by_protocol(spark, protocol, start):
    def build_clone_url(link):
        return urls.canonical_urls(urls.parse_repo_link(link, HOST), HOST, protocol)[
            "clone_url"
        ]

    assert evaluate_column_function(
        spark, build_clone_url, [f"https://{HOST}/o/r/tree/v", "junk"]
    ) == [f"{start}o/r.git", None]
