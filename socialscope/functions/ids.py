"""Signed ids: a positive id is a user, a negative one a group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_signed_id(signed: Column) -> tuple[Column, Column]:
    """Return ``(abs(id), is_user)`` where ``is_user`` is 1 for ids above zero.

    Zero counts as not a user.
    """
    return F.abs(signed), F.when(signed > 0, F.lit(1)).otherwise(F.lit(0))


def signed_id(abs_id: Column, is_user: Column) -> Column:
    """Inverse of :func:`split_signed_id`."""
    return F.when(is_user == 1, abs_id).otherwise(-abs_id)


def attachment_key(owner_id: Column, item_id: Column, prefix: str = "") -> Column:
    """``<prefix><owner>_<id>`` with the owner's sign kept, e.g. ``photo-1_5``."""
    return F.concat(F.lit(prefix), owner_id.cast("string"), F.lit("_"), item_id.cast("string"))
