"""Nested-field access with defaults, safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_or_default(col: Column, default) -> Column:
    """``col`` or ``default`` when it is null (an absent JSON field)."""
    return F.coalesce(col, F.lit(default))


def first_element_field(arr: Column, field: str, default) -> Column:
    """A field of the first element of an array of structs, ``default`` when empty or absent."""
    return F.coalesce(F.get(arr, 0).getField(field), F.lit(default))
