"""String helpers. Case-insensitive matching always uses ASCII case folding, regardless of locale."""

import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    replace,
    substr,
    translate,
    try_element_at,
)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of the given words literally."""
    return "(?:" + "|".join(re.escape(word) for word in words) + ")"


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null if the group is empty or there is no match."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the text. The caller must ensure that the text starts with it."""
    return substr(text, lit(len(prefix) + 1))


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(map_col, key)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections don't re-evaluate it.

    Catalyst inlines an aliased expression into every filter during predicate pushdown. A generator
    acts as an optimization barrier, and a single-element ``explode`` has negligible overhead.
    """
    return explode(array(value))


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
