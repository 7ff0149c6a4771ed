"""SQL expressions that scan the structure of raw JSON text at any nesting depth without a stack.

The text is split into *segments*, each ending at a bracket outside a string literal. The depth after
segment ``i`` can be computed from indexes alone: it is ``2j + 1 - i`` if the segment ends in opening
bracket ``j``, and ``i - 2k - 1`` if it ends in closing bracket ``k`` (all 0-based).

These functions take and return SQL strings, because nested lambdas are more readable in SQL.
"""

from collections.abc import Mapping

from stowline.functions.text import let

# The object fields to keep, each mapped to its own nested shape. The key ``*`` selects an array's elements.
Shape = Mapping[str, "Shape"]

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NON_BRACKET = r'[^"\[\]{}]++|' + _STRING
# A comma that is not followed by a key separates array elements.
_NEXT_ELEMENT = rf"(?s)\A\s*+,(?!\s*+{_STRING}\s*+:)"
_UNLIMITED = 2**31 - 1
_STRICT_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'maxNestingDepth', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}', 'maxStringLen', '{_UNLIMITED}')"
)


def split_into_chunks(text: str, size: int) -> str:
    """Split text into chunks of ``size`` characters, extending a chunk past the escape if it ends in a backslash."""
    return rf"regexp_extract_all({text}, r'(?s).{{1,{size}}}+(?:(?<=\\)\\*+.?)?', 0)"


def quote_count(chunk: str) -> str:
    """Count the unescaped double quotes (string delimiters) in a chunk."""
    return rf"""regexp_count(regexp_replace({chunk}, r'(?s)\\.', ''), '"')"""


def bracket_summary(chunk: str, in_string: bool) -> str:
    """Return a chunk's net depth change (``climb``) and its shallowest split point after an object in an array.

    ``gap_depth`` is the split point's depth relative to the chunk's start, and ``gap_at`` is its character offset.
    """
    is_split_point = (
        f"endswith(segments[i], '}}') AND get(segments, i + 1) RLIKE r'{_NEXT_ELEMENT}'"
    )
    split_points = f"transform({_places(']}')}, (i, k) -> if({is_split_point}, struct(i - 2 * k - 1 AS depth, i AS place), NULL))"
    summary = f"""struct(
        2 * size({_places('[{')}) - size(segments) AS climb,
        gap.depth AS gap_depth,
        length(array_join(slice(segments, 1, gap.place + 1), '')) - {in_string:d} AS gap_at
    )"""
    normalized_chunk = f"""concat('"', {chunk})""" if in_string else chunk
    return let(
        "segments",
        _split_at_brackets(normalized_chunk),
        let("gap", f"array_min({split_points})", summary),
    )


def prune_json(text: str, shape: Shape) -> str:
    """Prune JSON text to the fields in ``shape``, or return null if it is invalid.

    For duplicate keys, the last value is kept. Pruned values are still validated, and numbers too long for 64 bits
    become null. Validation uses Spark's own parser with its depth and length limits lifted.
    """
    blanked_json = rf"""regexp_replace({text}, r'\G([^"]*+){_VALID_STRING}', '$1""')"""
    validation = f"""from_json(concat('{{"skip":', {blanked_json}, ',"reached":1}}'), 'reached int', {_STRICT_PARSER_OPTIONS})"""
    depth = _shape_depth(shape)
    value_pattern = _value_pattern(depth + 1)
    truncated_json = _truncate_to_depth(f"concat('[', {text}, ']')", depth + 1)
    root_value = rf"regexp_extract({truncated_json}, r'(?s)\A\[\s*+({value_pattern})\s*+\]\z', 1)"
    return f"if({validation}.reached = 1, {_prune_value(root_value, shape, value_pattern)}, NULL)"


def _prune_value(text: str, shape: Shape, value_pattern: str) -> str:
    """Prune one value of bounded depth to ``shape``. A missing value is an empty string and stays empty."""
    if not shape:
        return rf"regexp_replace({text}, r'(?s)\A(?:[\[{{].*+|[-\d].{{20,}}+)', 'null')"
    members = (
        rf"""regexp_replace({_prune_value(_last_member_pattern(name, value_pattern), child_shape, value_pattern)}, r'(?s)\A(?=.)', '"{name}":')"""
        for name, child_shape in shape.items()
        if name != "*"
    )
    members_sql = ", ".join(["''", *members])
    object_body = f"array_join(array_remove(array({members_sql}), ''), ',')"
    array_body = "''"
    if "*" in shape:
        elements = (
            rf"regexp_extract_all(whole, r'(?s)\G[\[,]\s*+({value_pattern})\s*+', 1)"
        )
        array_body = f"array_join(transform({elements}, element -> {_prune_value('element', shape['*'], value_pattern)}), ',')"
    case_expr = f"""CASE left(whole, 1) WHEN '{{' THEN concat('{{', {object_body}, '}}')
        WHEN '[' THEN concat('[', {array_body}, ']') WHEN '' THEN '' ELSE 'null' END"""
    return let("whole", text, case_expr)


def _last_member_pattern(name: str, value_pattern: str) -> str:
    """Extract the last value for key ``name``, allowing Unicode escapes for any of its characters.

    This relies on a repeated regex group keeping its last capture.
    """
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    member_pattern = (
        rf'"{key_pattern}"\s*+:\s*+({value_pattern})|{_STRING}\s*+:\s*+{value_pattern}'
    )
    return rf"regexp_extract(whole, r'(?s)\A\{{(?:\s*+(?:{member_pattern})\s*+[,}}])*+', 1)"


def _truncate_to_depth(text: str, depth: int) -> str:
    """Empty the arrays and objects nested deeper than ``depth`` in text with balanced brackets."""
    open_indexes = f"filter({_places('[{')}, (i, j) -> 2 * j - i = {depth})"
    close_indexes = f"filter({_places(']}')}, (i, k) -> i - 2 * k - 1 = {depth})"
    retained_spans = f"""zip_with(array_prepend({close_indexes}, -1), array_append({open_indexes}, size(segments) - 1), (left_at, until) ->
        concat_ws('', right(get(segments, left_at), 1), slice(segments, left_at + 2, until - left_at)))"""
    return let(
        "segments", _split_at_brackets(text), f"array_join({retained_spans}, '')"
    )


def _split_at_brackets(text: str) -> str:
    return rf"regexp_extract_all({text}, r'(?s)\G(?:{_NON_BRACKET})*+[\[\]{{}}]', 0)"


def _places(brackets: str) -> str:
    """Return the indexes of the ``segments`` that end in one of ``brackets``."""
    ends_with_bracket = " OR ".join(
        f"endswith(segment, '{bracket}')" for bracket in brackets
    )
    return f"filter(transform(segments, (segment, place) -> if({ends_with_bracket}, place, NULL)), place -> place IS NOT NULL)"


def _value_pattern(depth: int) -> str:
    nested = ""
    for _ in range(depth):
        nested = rf"|[\[{{](?:{_NON_BRACKET}{nested})*+[\]}}]"
    return rf"(?:{_STRING}|[-+.\w]++{nested})"


def _shape_depth(shape: Shape) -> int:
    return max(
        (1 + _shape_depth(child_shape) for child_shape in shape.values()), default=0
    )
