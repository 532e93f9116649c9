"""A membership table of fixed size that can travel to every task.

It answers "not in the set" for sure and "perhaps" otherwise, so it may only
spare work, never decide. However large the set grows, the table does not.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table (2 MB).
BITS = 1 << 24


def bit_table(rows: DataFrame, number: str) -> np.ndarray:
    """The 64-bit numbers in a column as bits; at most ``BITS / 64`` rows reach the driver."""
    slot = F.pmod(F.col(number), F.lit(BITS))
    parts = rows.groupBy(F.floor(slot / 64).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("bits")).collect()
    bits = np.zeros(BITS // 64, dtype=np.int64)
    for part in parts:
        bits[part["at"]] = part["bits"]
    return bits.view(np.uint64)


def perhaps_in(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``numbers`` the table may hold."""
    slot = numbers % np.uint64(BITS)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
