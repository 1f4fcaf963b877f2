"""Helpers over parsed JSON (Spark ``VARIANT``) values.

Payloads are parsed once with ``try_parse_json``; fields are then read with
``try_variant_get``.  A variant distinguishes an absent key (SQL null) from a
JSON null (a variant null), which the precedence rules need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elements(v: Column, path: str = "$") -> Column:
    """An array at ``path`` as ``ARRAY<VARIANT>``, null if absent or not a list."""
    return F.try_variant_get(v, path, "array<variant>")


def as_struct(v: Column, keys) -> Column:
    """A JSON object as a struct of text fields named ``keys``; absent keys are null."""
    schema = "struct<" + ",".join(f"`{k}`:string" for k in keys) + ">"
    return F.try_variant_get(v, "$", schema)


def as_list(v: Column) -> Column:
    """A JSON array as ``ARRAY<STRING>``; null otherwise."""
    return F.try_variant_get(v, "$", "array<string>")


def present_text(s: Column) -> Column:
    """A text value that is neither null nor empty."""
    return F.coalesce(F.length(F.trim(s)) > 0, F.lit(False))


def first_text(*values: Column) -> Column:
    """The first present text of several candidates, else null.  Zero is a value."""
    expr = None
    for v in values:
        expr = F.when(present_text(v), v) if expr is None else expr.when(present_text(v), v)
    return expr


def text_number(s: Column) -> Column:
    """Numeric text as a finite double; null when absent, not numeric or not finite."""
    d = s.try_cast("double")
    return F.when(F.abs(d) < F.lit(float("inf")), d)
