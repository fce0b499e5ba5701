"""Reading Arrow batches in slices of bounded text size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 4_000_000, text: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text column of a slice holds about ``max_bytes``, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def texts_of(batch: pa.RecordBatch, text: int = 1) -> list[str]:
    """The texts of a slice; a null text is empty."""
    return pc.fill_null(batch.column(text), "").to_pylist()


def lowest(rows: DataFrame, order: str, most: int) -> DataFrame:
    """Rows among which the ``most`` with the lowest hashes in ``order`` are, and few others, whatever the size of the table.

    Sorted out of these, a sample of ``most`` rows reaches the driver without as many from every partition.
    """
    share = 4 * most / max(1, rows.select(order).count())
    return rows if share >= 1 else rows.where(F.col(order) < int(share * 2**64) - 2**63)
