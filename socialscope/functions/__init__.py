"""Column-level helpers: signed ids, local time and JSON fields."""

from socialscope.functions.ids import attachment_key, signed_id, split_signed_id
from socialscope.functions.time import (
    epoch_to_local,
    local_to_epoch,
    lookback_cutoff,
    slot_time,
)
from socialscope.functions.json import field_or_default, first_element_field

__all__ = [
    "attachment_key",
    "signed_id",
    "split_signed_id",
    "epoch_to_local",
    "local_to_epoch",
    "lookback_cutoff",
    "slot_time",
    "field_or_default",
    "first_element_field",
]
