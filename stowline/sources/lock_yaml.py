"""Convert lock file YAML to JSON row by row, keeping only the requested keys.

Scalars are kept as strings so that a hash such as ``0123`` or ``1e5`` isn't coerced to a number. Each is
prefixed with its style: ``=`` for plain scalars, and ``:`` for quoted or block scalars.
"""

import json
import sys
import threading
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
import yaml
from pyspark import cloudpickle

# Serialize this module with the task so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULLS = frozenset(("", "~", "null", "Null", "NULL"))
_LEVELS_PER_MEGABYTE = 2048


def to_json(projection: dict, texts: pa.Array) -> pa.Array:
    """Convert YAML documents to JSON, returning null for invalid YAML.

    ``projection`` maps each key to keep, or ``*`` for all keys, to the projection for its children.
    """
    texts = texts.fill_null("").to_pylist()
    # PyYAML's C extension has no recursion limit, so size the thread's stack for the worst-case nesting depth.
    max_depth = max((sum(map(text.count, "[{-?:")) for text in texts), default=0)
    previous_stack_size = threading.stack_size(
        (8 + max_depth // _LEVELS_PER_MEGABYTE) << 20
    )
    try:
        with ThreadPoolExecutor(1) as pool:
            return pool.submit(
                pa.array,
                (_yaml_to_json(text, projection) for text in texts),
                pa.string(),
            ).result()
    finally:
        threading.stack_size(previous_stack_size)


def _yaml_to_json(text: str, projection: dict) -> str | None:
    try:
        root = (
            None
            if _has_unclosed_brackets(text)
            else yaml.compose(text, yaml.CBaseLoader)
        )
        return root and json.dumps(_project_node(root, projection, {}))
    except (yaml.YAMLError, RecursionError):
        return None


def _has_unclosed_brackets(text: str) -> bool:
    """Detect unclosed brackets early. The parser also rejects them, but in time quadratic in the nesting depth."""
    closing_count = text.count("]") + text.count("}")
    opening_tokens = (
        token for token in yaml.scan(text, yaml.CBaseLoader) if token.id in ("[", "{")
    )
    return text.count("[") + text.count("{") > closing_count and any(
        islice(opening_tokens, closing_count, None)
    )


def _project_node(
    node: yaml.Node, projection: dict, merge_cache: dict
) -> dict | list | str | None:
    if node.id == "scalar":
        return (
            ":" + node.value
            if node.style
            else None if node.value in _NULLS else "=" + node.value
        )
    if node.id == "sequence":
        return (
            [_project_node(child, projection["*"], merge_cache) for child in node.value]
            if "*" in projection
            else []
        )
    members = _resolve_members(node, merge_cache).items()
    if "*" in projection:
        return {
            key: _project_node(child, projection["*"], merge_cache)
            for key, child in members
        }
    return {
        key: _project_node(child, projection[key], merge_cache)
        for key, child in members
        if key in projection
    }


def _resolve_members(node: yaml.Node, merge_cache: dict) -> dict[str, yaml.Node]:
    """Return a mapping's members with its merge key (``<<``) resolved. ``merge_cache`` memoizes merged mappings."""
    if node.id != "mapping":
        raise yaml.YAMLError("only mappings can be merged")
    members = {key.value: child for key, child in node.value if key.id == "scalar"}
    if sources := members.pop("<<", None):
        for source in sources.value if sources.id == "sequence" else [sources]:
            if source not in merge_cache:
                merge_cache[source] = _resolve_members(source, merge_cache)
            members = merge_cache[source] | members
    return members
