"""A table of flags that tells which hashes can't be in a set, small enough to be sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 22, 30


def slots_for(count: int) -> int:
    """Sixteen slots or more for each of ``count`` hashes, but never more than a gigabit: then more hashes pass."""
    return 1 << min(MOST_BITS, max(LEAST_BITS, (16 * count).bit_length()))


def slot_flags(hashes: DataFrame, column: str, slots: int) -> np.ndarray:
    """One bit by slot, eight to a byte; a 64-bit hash has the slot that is its remainder by ``slots``, a power of two.

    Executors build the bitmaps; the driver puts them side by side.
    """
    slot = F.col(column).bitwiseAND(slots - 1) + 1
    maps = hashes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    flags = np.zeros(slots // 8, np.uint8)
    for row in maps.toLocalIterator():
        flags[(row.bucket - 1) * len(row.bits) :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return flags


def may_hold(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has a slot that is set."""
    slots = hashes & np.uint64(8 * len(flags) - 1)
    return (flags[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
