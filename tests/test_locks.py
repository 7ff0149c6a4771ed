"""Tests for lock file parsing. Malformed and pathological lock files are synthetic."""

from itertools import product

import pyarrow as pa
import pytest
import yaml
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stowline.operators.lineage import describe_stages
from stowline.sources import lock_yaml
from stowline.sources.locks import parse_locks, stage_inputs, stage_outputs
from tests.support import assert_same_rows, create_df

REGULAR_LOCK = """\
schema: '2.0'
stages:
  get:
    cmd: |-
      outs:
      size: big
      - path: decoy
    params:
      params.yaml:
        size: 72
    deps: []
    outs:
    - path: "two words: größe"
      hash: md5
      md5: 0123.dir
      size: 10
      nfiles: 2
  make@1:
    cmd: bash make.sh
    deps:
    - path: in
      etag: 1e5
    outs:
    - path: out/a
      md5: ""
      cache: false
    - path: out/b
"""


def parsed(spark, texts, in_detail=False):
    return parse_locks(
        create_df(spark, "revision_id int, lock_text string", enumerate(texts)),
        in_detail,
    )


def test_scalars_are_preserved_across_yaml_styles(spark):
    styles = product([True, False, None], [2, 5], [20, 200], ["\n", "\r\n"])
    lock = yaml.safe_load(REGULAR_LOCK)
    texts = [
        yaml.safe_dump(
            lock,
            default_flow_style=flow,
            indent=indent,
            width=width,
            line_break=newline,
            sort_keys=False,
        )
        for flow, indent, width, newline in styles
    ]
    expected_stages = [
        ("get", [], [["two words: größe", "md5", "0123.dir", None, None, 10, 2]]),
        (
            "make@1",
            [["in", None, None, None, "1e5", None, None]],
            [["out/a", None, "", None, None, None, None], ["out/b", *[None] * 6]],
        ),
    ]
    assert_same_rows(
        parsed(spark, [REGULAR_LOCK, *texts]).select("stages"),
        [(expected_stages,)] * (len(texts) + 1),
    )


def test_anchors_merge_keys_and_integer_bases_are_resolved(spark):
    text = "base: &b {md5: abc, size: 0x10}\nstages: {s: {outs: [{<<: *b, path: p, size: 1_000}, {<<: *b, path: q}]}}"
    sizes = {
        "-017": -15,
        "0b11": 3,
        "+5": 5,
        "0": 0,
        "~": None,
        str(2**63 - 1): 2**63 - 1,
    }
    texts = [
        text,
        *(f"stages: {{s: {{outs: [{{path: r, size: {size}}}]}}}}" for size in sizes),
    ]
    expected = [
        ("p", "abc", 1000),
        ("q", "abc", 16),
        *(("r", None, size) for size in sizes.values()),
    ]
    assert_same_rows(
        stage_outputs(parsed(spark, texts)).select(
            "out_path", "out_hash", "size_bytes"
        ),
        expected,
    )


@pytest.mark.parametrize("in_detail", [False, True])
def test_single_malformed_element_makes_lock_unreadable(spark, in_detail):
    invalid_fields = [
        "size: '1'",
        "size: true",
        "size: 99999999999999999999",
        "md5: [a]",
        "path: null",
        "<<: &a {<<: *a}",
    ]
    invalid_fields += [
        "size: 0xffffffffffffffff",
        "nfiles: 1.5",
        "size: 08",
        "size: {}",
    ]
    invalid_texts = [
        f"stages: {{s: {{outs: [{{path: p, {field}}}]}}}}" for field in invalid_fields
    ]
    invalid_texts += [
        f"stages: {{s: {stage}}}"
        for stage in ("~", "[]", "x", "{outs: x}", "{outs: {path: p}}", "{deps: [~]}")
    ]
    invalid_texts += [
        None,
        "",
        "~",
        "text",
        "[]",
        "stages: []",
        "stages: ''",
        "stages: {s: {outs: [x]}}",
        "{}\n---\n{}",
    ]
    valid_texts = ["{}", "stages:", "stages: {s: {deps: ~}}"]
    locks_df = parsed(spark, invalid_texts + valid_texts, in_detail)
    assert_same_rows(
        locks_df.filter("stages IS NULL").select("lock_text"), zip(invalid_texts)
    )


@pytest.mark.parametrize("opener", ["[", "- ", "{a: "])
def test_excessive_nesting_returns_null_without_crashing(spark, opener):
    assert parsed(spark, [opener * 200_000]).select("stages").first() == (None,)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"0123bxo_:.-+e \n\"'[]{}&*?=|>%,<", "!!int ", "!!set ", "2025-13-45"]
        )
    ).map("".join)
)
@example('"!!int "')
def test_yaml_to_json_never_raises(size):
    lock_yaml.to_json({"*": {"*": {}}}, pa.array([f"item:\n  size: {size}\n"]))


def test_params_allow_unbounded_nesting_flow_pairs_and_aliases(spark):
    deeply_nested = "[" * 5000 + "]" * 5000
    exponential_aliases = ", ".join(
        f"&a{i + 1} {{<<: [*a{i}, *a{i}], k: [*a{i}, *a{i}]}}" for i in range(60)
    )
    texts = [
        f"stages:\n s:\n  cmd: [make, test]\n  params: {params}\n  outs:\n  - path: p\n    push: no"
        for params in (
            deeply_nested,
            f"[&a0 {{}}, {exponential_aliases}]",
            "&loop [*loop]",
            f"[{'a: 1, b: 2, ' * 9}]",
            "['[[[{{{', a: 1]",
        )
    ]
    expected = [(i, "s", "make\ntest", None, False, 1, []) for i in range(len(texts))]
    assert_same_rows(describe_stages(parsed(spark, texts, in_detail=True)), expected)


def test_dependency_origin_is_read_from_nested_repo_field(spark):
    locks_df = parsed(
        spark,
        ["stages: {s: {deps: [{path: p, repo: {url: u, rev_lock: 012}}]}}"],
        in_detail=True,
    )
    origins_df = stage_inputs(locks_df).select(
        "repo", "rev", "rev_lock", "url", "update"
    )
    assert_same_rows(origins_df, [(None, None, "012", "u", None)])
