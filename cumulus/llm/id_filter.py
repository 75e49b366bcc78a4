"""A filter of fixed size that tells most documents apart from a few wanted ones, so that only texts
which may be wanted go through a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Bits of the filter (2 MB in all, whatever the number of documents).
SLOTS = 1 << 24
_BITS_PER_ROW = 1 << 15


def _slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)) + 1


def may_be_among(ids: DataFrame, doc_id: Column) -> Column:
    """True for each ``doc_id`` (bigint) that the table ``ids`` has in its column of that name, and for few
    others: one in 16 million for each wanted document.  False for NULL.

    Runs one job, whose result is at most the filter's own size."""
    slots = ids.select(_slot(F.col("doc_id")).alias("slot"))
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for row in parts.collect():
        first = (row["part"] - 1) * _BITS_PER_ROW // 8
        bits[first : first + _BITS_PER_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    held = ids.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def among(slot: pa.Array) -> pa.Array:
        at = slot.to_numpy(zero_copy_only=False) - 1
        return pa.array(held.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return doc_id.isNotNull() & among(_slot(doc_id))
