"""Ordered include and exclude rules for transfers, written as ``+ pattern`` and ``- pattern``.

A glob pattern matches a key's trailing path segments, or the whole key if it starts with a slash.
``*`` and ``?`` match within a segment, while ``**`` matches across segments. ``[a-c]`` is a character
class, ``{a,b}`` is an alternation, and a backslash escapes the next character. A trailing slash
matches everything under that folder.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

_TOKEN = re.compile(r"\\.|\*\*|\[[^\]]+\]|.", re.DOTALL)
_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")"}


def first_matching_rule(key: Column, rules: Sequence[str]) -> Column:
    """Return the 1-based index of the first matching rule, or null if none matches."""
    match_indexes = (
        when(key.rlike(_rule_to_regex(rule)), index)
        for index, rule in enumerate(rules, 1)
    )
    return coalesce(*match_indexes, lit(None).cast("int"))


def rule_includes(rule_index: Column, rules: Sequence[str]) -> Column:
    """Return whether the matched rule is an include rule. Keys that match no rule are included."""
    exclude_indexes = [
        index for index, rule in enumerate(rules, 1) if rule.startswith("-")
    ]
    return ~coalesce(rule_index, lit(0)).isin(exclude_indexes)


def _rule_to_regex(rule: str) -> str:
    sign, _, pattern = rule.partition(" ")
    if sign not in ("+", "-") or not pattern:
        raise ValueError(f"a rule is '+ pattern' or '- pattern', not {rule!r}")
    if pattern.endswith("/"):
        pattern += "**"
    parts, brace_depth = [], 0
    for token in _TOKEN.findall(pattern.removeprefix("/")):
        brace_depth += (token == "{") - (token == "}")
        if brace_depth < 0:
            break
        parts.append(_token_to_regex(token, brace_depth > 0))
    if brace_depth:
        raise ValueError(f"unbalanced braces in {rule!r}")
    anchor = r"\A" if pattern.startswith("/") else r"(?:\A|/)"
    return rf"(?s){anchor}{''.join(parts)}\z"


def _token_to_regex(token: str, in_alternation: bool) -> str:
    if token == "," and in_alternation:
        return "|"
    if token.startswith("[") and len(token) > 1:
        char_class = re.sub(r"[\[&]", r"\\\g<0>", token[1:-1])
        return "[" + re.sub(r"\A!", "^", char_class) + "]"
    return _WILDCARDS.get(token) or re.escape(token[-1])
