"""Test listing and loader response parsing against Python's JSON parser. Pathological and malformed inputs are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from stowline.sources.json_chunks import in_chunks, regroup_into_pieces
from stowline.sources.listings import CHUNK_SIZE, parse_listings
from stowline.sources.polls import parse_polls
from stowline.sources.tables import DIR_LISTINGS
from stowline.storage.workspace import materialize
from tests.support import assert_same_rows, create_df

KEYS = [
    '"relpath"',
    '"md5"',
    '"size"',
    '"files"',
    r'"\u006Dd5"',
    r'"\u0066iles"',
    '"x"',
    r'"},{\""',
]
SCALARS = [
    '"a"',
    '"é🧪"',
    '""',
    r'"\\"',
    r'"\"},{\\\""',
    '"]}"',
    "7",
    "-0",
    "1.0",
    "9" * 19,
    "9" * 30,
    "true",
    "null",
]
PATHOLOGICAL_JSON = [
    "[" * 1200 + "]" * 1200,
    '{"md5":' * 30_000 + "0" + "}" * 30_000,
    "1" * 1100,
    '{"%s": 1}' % ("k" * 60_000),
]


def random_listing(rng: Random) -> str:
    def join_with_commas(parts) -> str:
        return rng.choice([",", " ,\n"]).join(parts)

    def random_array(depth: int) -> str:
        return f"[{join_with_commas(rng.choice([random_object, random_object, random_value])(depth - 1) for _ in range(rng.randrange(7)))}]"

    def random_object(depth: int) -> str:
        return "{%s}" % join_with_commas(
            f"{rng.choice(KEYS)}: {random_value(depth - 1)}"
            for _ in range(rng.randrange(4))
        )

    def random_value(depth: int) -> str:
        return (
            rng.choice([random_array, random_object])(depth)
            if depth > 0 and rng.random() < 0.3
            else rng.choice(SCALARS)
        )

    members = (
        f"{rng.choice(KEYS[3:7])}:{rng.choice([random_array, random_array, random_value])(3)}"
        for _ in range(3)
    )
    text = (
        random_array(4) if rng.random() < 0.4 else " {%s} " % join_with_commas(members)
    )
    mutation_pos = rng.randrange(len(text))
    return (
        text
        if rng.random() < 0.6
        else text[:mutation_pos]
        + rng.choice(["", *'"\\,[]{}\n'])
        + text[mutation_pos + 1 :]
    )


def reference_listing_rows(dir_hash: str, text: str) -> list[tuple]:
    def get_typed_field(entry: dict, name: str, field_type: type):
        return (
            entry.get(name)
            if type(entry.get(name)) is field_type
            and (field_type is str or entry[name] < 2**63)
            else None
        )

    try:
        document = json.loads(text)
    except ValueError:
        document = None
    files = document.get("files") if isinstance(document, dict) else document
    if not isinstance(files, list):
        return [(dir_hash, False, None, None, None, 0, text)]
    entries = [*enumerate(entry for entry in files if isinstance(entry, dict))] or [
        (None, {})
    ]
    return [
        (
            dir_hash,
            True,
            i,
            get_typed_field(item, "relpath", str),
            get_typed_field(item, "md5", str),
            get_typed_field(item, "size", int) or 0,
            None,
        )
        for i, item in entries
    ]


@pytest.mark.parametrize("chunk_size", [7, 60, CHUNK_SIZE])
def test_random_listings_match_python_parser_at_any_chunk_size(
    spark, configure, chunk_size
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    rng = Random(chunk_size)
    listings = [(str(i), random_listing(rng)) for i in range(600)]
    parsed_df = parse_listings(create_df(spark, DIR_LISTINGS, listings), chunk_size)
    assert_same_rows(
        parsed_df,
        [row for listing in listings for row in reference_listing_rows(*listing)],
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_pathological_elements_invalidate_listing_only_when_malformed(spark):
    malformed_json = "[" * 1200 + "1," + "]" * 1200
    listings, expected = [], []
    for count in (100, 100_000):
        half_entries = ", ".join(['{"md5": "abc"}'] * (count // 2))
        listings.append(
            (
                f"sound-{count}",
                f"[{half_entries}, [{'], ['.join(PATHOLOGICAL_JSON)}], {PATHOLOGICAL_JSON[2]}, {half_entries}]",
            )
        )
        listings.append(
            (
                f"broken-{count}",
                f'{{"files": [{half_entries}, {malformed_json}, {half_entries}]}}',
            )
        )
        expected += [
            (f"sound-{count}", True, count, None),
            (f"broken-{count}", False, 0, listings[-1][1]),
        ]
    grouped_listings = parse_listings(create_df(spark, DIR_LISTINGS, listings)).groupBy(
        "dir_hash", "is_readable"
    )
    assert_same_rows(
        grouped_listings.agg(
            count_distinct("entry_no", "file_md5"), F.max("listing_json")
        ),
        expected,
    )


def test_response_with_pathological_unknown_or_mistyped_fields_parses_as_report(spark):
    response_template = '{"x": %s, "payload": {"overallStatus": {"status": "S", "totalRecords": %s, "errors": {"code": "C"}}}}'
    responses = [response_template % (value, value) for value in PATHOLOGICAL_JSON]
    parsed_df = parse_polls(
        create_df(
            spark, "response_json string", zip([*responses, responses[0] + ', "x": 1'])
        )
    )
    expected = [(True, "S", None, "C")] * len(PATHOLOGICAL_JSON) + [
        (False, None, None, None)
    ]
    assert_same_rows(
        parsed_df.select("is_report", "status", "total_records", "errors.code"),
        expected,
    )


def test_scan_splits_most_chunks_but_never_inside_strings_or_nested_arrays(spark):
    entry = r'{"relpath": "},{\"},{\\", "inner": [{}, {}]}'
    json_df = create_df(
        spark, "array_depth int, json string", [(1, f"[{','.join([entry] * 200)}]")]
    )
    pieces = (
        regroup_into_pieces(materialize(in_chunks(json_df, "json", 101)))
        .sort("piece_no")
        .collect()
    )
    assert "".join(piece.text for piece in pieces) == json_df.first().json
    assert all(
        piece.text.endswith(entry + "]" * piece.is_last) and len(piece.text) < 3 * 101
        for piece in pieces
    )
