"""Parse pipeline lock files: YAML that lists each stage's inputs (``deps``) and outputs (``outs``).

Spark has no YAML reader, so a single Arrow UDF converts the required keys to JSON. Spark then validates the
schema and casts the values. A lock is readable only if it fully matches the expected schema.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    from_json,
    posexplode,
    when,
)

from stowline.functions.content import effective_hash
from stowline.functions.text import evaluate_once, let
from stowline.sources import lock_yaml

_TEXT_FIELDS = ("path", "hash", "md5", "checksum", "etag")
_INTEGER_FIELDS = ("size", "nfiles")
_ITEM_FIELDS = dict.fromkeys((*_TEXT_FIELDS, *_INTEGER_FIELDS), {})
_ITEM_TYPE = ", ".join(
    f"{name}: {'bigint' if name in _INTEGER_FIELDS else 'string'}"
    for name in _ITEM_FIELDS
)
STAGES_TYPE = f"array<struct<stage: string, deps: array<struct<{_ITEM_TYPE}>>, outs: array<struct<{_ITEM_TYPE}>>>>"

# Fields parsed only when in_detail is true. Invalid values here never make a lock unreadable.
_SOURCE_FIELDS = dict.fromkeys(("rev", "rev_lock", "url", "update"), {})
_ORIGIN_FIELDS = {"repo": _SOURCE_FIELDS, **_SOURCE_FIELDS}
_STORAGE_FIELDS = dict.fromkeys(("cache", "push", "remote"), {})
_STAGE_SETTING_FIELDS = {"cmd": {"*": {}}, "wdir": {}, "frozen": {}}
_BOOLEAN_FIELDS = ("update", "cache", "push", "frozen")

# Patterns for non-decimal YAML integers, limited to the number of digits that fit in 64 bits.
_DIGITS_BY_BASE = {
    16: "0x0*([0-9a-fA-F]{1,16})",
    8: "0+([0-7]{1,21})",
    2: "0b0*([01]{1,64})",
}


def parse_locks(revisions: DataFrame, in_detail: bool = False) -> DataFrame:
    """Add ``stages``, an array of (stage, deps, outs), parsed from ``lock_text``.

    ``stages`` is null for unreadable locks, and only those retain ``lock_text``, for quarantine.
    ``in_detail`` also parses fields that manifests don't need: a stage's ``settings``, an input's ``origin``
    and an output's ``storage``.
    """
    dep_fields, out_fields, setting_fields = (
        (
            _ITEM_FIELDS | _ORIGIN_FIELDS,
            _ITEM_FIELDS | _STORAGE_FIELDS,
            _STAGE_SETTING_FIELDS,
        )
        if in_detail
        else (_ITEM_FIELDS, _ITEM_FIELDS, {})
    )
    projection = {
        "stages": {
            "*": {
                "deps": {"*": dep_fields},
                "outs": {"*": out_fields},
                **setting_fields,
            }
        }
    }
    stage_schema = _struct_type(
        setting_fields,
        deps=f"array<{_struct_type(dep_fields)}>",
        outs=f"array<{_struct_type(out_fields)}>",
    )
    lock_json = arrow_udf(lambda texts: lock_yaml.to_json(projection, texts), "string")(
        "lock_text"
    )
    lock = from_json(
        lock_json,
        f"stages map<string, {stage_schema}>, misfit string",
        {"columnNameOfCorruptRecord": "misfit"},
    )
    parsed = revisions.withColumn("lock", lock).withColumn(
        "stages", evaluate_once(expr(_stages_sql(in_detail)))
    )
    return parsed.drop("lock").withColumn(
        "lock_text", when(col("stages").isNull(), col("lock_text"))
    )


def readable(locks: DataFrame) -> DataFrame:
    """Return the locks that were parsed successfully."""
    return locks.filter(col("stages").isNotNull()).drop("lock_text")


def unreadable(locks: DataFrame) -> DataFrame:
    """Return the locks that could not be parsed, with their raw text."""
    return locks.filter(col("stages").isNull()).drop("stages")


def item_hash(item: Column) -> Column:
    """Return the effective hash of an element of ``deps`` or ``outs``."""
    return effective_hash(item["hash"], item["md5"], item["checksum"], item["etag"])


def stage_outputs(locks: DataFrame) -> DataFrame:
    """Return one row per output: stage, out_no, out_path, out_hash, size_bytes and nfiles."""
    return _explode_stage_items(locks, "outs", "out")


def stage_inputs(locks: DataFrame) -> DataFrame:
    """Return one row per input: stage, dep_no, dep_path, dep_hash, size_bytes, nfiles and the origin columns.

    Requires locks parsed with ``in_detail=True``. The origin columns are repo, rev, rev_lock, url and update.
    """
    return _explode_stage_items(locks, "deps", "dep", "item.origin.*")


def _explode_stage_items(
    locks: DataFrame, array_field: str, prefix: str, *extra_cols: str
) -> DataFrame:
    passthrough_cols = [
        name for name in locks.columns if name not in ("stages", "lock_text")
    ]
    stages = locks.select(*passthrough_cols, explode("stages").alias("step"))
    exploded = stages.select(
        *passthrough_cols,
        "step.stage",
        posexplode(f"step.{array_field}").alias("no", "item"),
    )
    return exploded.select(
        *passthrough_cols,
        "stage",
        col("no").alias(f"{prefix}_no"),
        col("item.path").alias(f"{prefix}_path"),
        item_hash(col("item")).alias(f"{prefix}_hash"),
        col("item.size").alias("size_bytes"),
        "item.nfiles",
        *extra_cols,
    )


def _struct_type(scalar_fields: dict, **typed_fields: str) -> str:
    """Build a struct DDL type, declaring ``scalar_fields`` as strings.

    If a list or mapping appears where a scalar is expected, Spark returns its JSON text.
    """
    fields = typed_fields | dict.fromkeys(scalar_fields, "string")
    return f"struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in fields.items())}>"


def _stages_sql(in_detail: bool) -> str:
    """Build SQL that extracts typed stages from the ``lock`` column, or null if schema validation fails."""
    deps, outs = (
        f"coalesce(step.value.{field}, array())" for field in ("deps", "outs")
    )
    stages = "coalesce(map_entries(lock.stages), array())"
    is_valid = f"""lock IS NOT NULL AND lock.misfit IS NULL AND forall({stages}, step -> step.value IS NOT NULL
        AND forall(concat({_nodes_by_type_sql(deps)}, {_nodes_by_type_sql(outs)}), item ->
            item.texts[0] IS NOT NULL
            AND forall(item.texts, node -> node IS NULL OR {_text("node")} IS NOT NULL)
            AND forall(item.integers, node -> node IS NULL OR {_integer_sql("node")} IS NOT NULL)))"""
    item = _typed_fields_sql("item", _ITEM_FIELDS)
    origin = ""
    storage = ""
    settings = ""
    if in_detail:
        origin = f", {_origin_sql()} AS origin"
        storage = f", struct({_typed_fields_sql('item', _STORAGE_FIELDS)}) AS storage"
        settings = f", struct({_command_sql()} AS cmd, {_typed_fields_sql('step.value', ('wdir', 'frozen'))}) AS settings"
    return f"""if({is_valid}, transform({stages}, step -> struct(
        step.key AS stage,
        transform({deps}, item -> struct({item}{origin})) AS deps,
        transform({outs}, item -> struct({item}{storage})) AS outs
        {settings}
    )), NULL)"""


def _nodes_by_type_sql(items: str) -> str:
    texts, integers = (
        ", ".join(f"item.{name}" for name in names)
        for names in (_TEXT_FIELDS, _INTEGER_FIELDS)
    )
    return f"transform({items}, item -> struct(array({texts}) AS texts, array({integers}) AS integers))"


def _origin_sql() -> str:
    """Build SQL for an imported input's origin, whose fields are on the item itself or nested under ``repo``."""
    coalesced = ", ".join(
        f"coalesce(item.`{name}`, nested.`{name}`) AS `{name}`"
        for name in _SOURCE_FIELDS
    )
    nested = f"from_json(item.repo, '{_struct_type(_SOURCE_FIELDS)}')"
    return let(
        "origin",
        let("nested", nested, f"struct(item.repo, {coalesced})"),
        f"struct({_typed_fields_sql('origin', _ORIGIN_FIELDS)})",
    )


def _command_sql() -> str:
    """Build SQL for a stage's command, joining a list of commands with line feeds."""
    lines = f"transform(from_json(step.value.cmd, 'array<string>'), line -> {_text('line')})"
    return f"coalesce({_text('step.value.cmd')}, array_join(array_remove({lines}, ''), char(10)))"


def _typed_fields_sql(struct_expr: str, names: Iterable[str]) -> str:
    parsers = {
        name: (
            _integer_sql
            if name in _INTEGER_FIELDS
            else _boolean_sql if name in _BOOLEAN_FIELDS else _text
        )
        for name in names
    }
    return ", ".join(
        f"{parse(f'{struct_expr}.`{name}`')} AS `{name}`"
        for name, parse in parsers.items()
    )


def _text(node: str) -> str:
    return f"if(left({node}, 1) IN ('=', ':'), substr({node}, 2), NULL)"


def _boolean_sql(node: str) -> str:
    value = f"lower({_text(node)})"
    return f"CASE WHEN {value} IN ('true', 'yes', 'on') THEN true WHEN {value} IN ('false', 'no', 'off') THEN false END"


def _integer_sql(node: str) -> str:
    """Build SQL that parses a plain YAML scalar as an integer, or null if it is invalid or overflows 64 bits."""
    digits = f"replace({node}, '_')"
    cases = [
        rf"WHEN NOT {node} RLIKE r'\A=[-+]?\d' THEN NULL",
        rf"WHEN {digits} RLIKE r'\A=[-+]?(?:0|[1-9]\d*)\z' THEN substr({digits}, 2)",
    ]
    for base, digit_pattern in _DIGITS_BY_BASE.items():
        pattern = rf"r'\A=[-+]?{digit_pattern}\z'"
        magnitude = f"conv(regexp_extract({digits}, {pattern}, 1), {base}, 10)"
        cases.append(
            f"WHEN {digits} RLIKE {pattern} THEN concat(if(startswith({node}, '=-'), '-', ''), {magnitude})"
        )
    return f"try_cast(CASE {' '.join(cases)} END AS BIGINT)"
