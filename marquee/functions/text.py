"""Column expressions for parsing and tokenizing text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    when,
)

# Possessive quantifiers keep matching time linear and avoid stack overflows on long input.
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
_QUOTED = rf"""(?:'(?:[^'\\]++|{_ESCAPE})*+'|"(?:[^"\\]++|{_ESCAPE})*+")"""
_STRING_LIST = rf"\A\s*+\[\s*+(?:{_QUOTED}\s*+(?:,\s*+{_QUOTED}\s*+)*+)?\]\s*+\z"

_TERM = r"[\p{L}\p{N}_]{2,}"


def coalesce_to_empty_array(strings: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(strings, array().cast("array<string>"))


def parse_string_list(text: Column) -> Column:
    """Parse a literal such as ``['a', "b"]`` without evaluating it as code. Malformed input returns an empty array."""
    strings = from_json(text, "array<string>", {"allowUnquotedControlChars": "true"})
    return coalesce_to_empty_array(when(text.rlike(_STRING_LIST), strings))


def terms(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numbers or underscores."""
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def label_by_prefix(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the first matching prefix, or null if none matches."""
    return coalesce(
        *[when(text.startswith(prefix), label) for prefix, label in labels.items()]
    )


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the names of the checks whose failure condition is true, in input order."""
    return array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )


def once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value instead of re-evaluating it.

    Predicate pushdown inlines a plain expression into every pushed filter. A generator acts as an optimization
    barrier.
    """
    return explode(array(expr))
