"""A map of one bit per hash that tells scans which rows a join can use.

Rows whose bit is clear are certainly absent. With more values more bits are set and fewer
rows are spared; results don't depend on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value

ship_by_value(__name__)

BITS = 1 << 23  # 1 MB
MOST_BITS = 1 << 29  # 64 MB


def bits_for(n_values: int) -> int:
    """A size at which so many values mark at most one hash in eight by chance, up to 64 MB."""
    return min(max(1 << (8 * n_values).bit_length(), BITS), MOST_BITS)


def bit_map(rows: DataFrame, hashed: Column, n_bits: int = BITS) -> bytes:
    """The map of the 64-bit hashes in `hashed`, built in parallel. n_bits is a power of two."""
    # A signed hash and its unsigned form differ by 2**64, which n_bits divides.
    bits = rows.select((F.pmod(hashed, F.lit(n_bits)) + 1).alias("bit")).where("bit IS NOT NULL")
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    out = bytearray(n_bits // 8)
    for bucket, part in parts:
        out[(bucket - 1) * len(part): bucket * len(part)] = part
    return bytes(out)


def marked(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes have their bit set."""
    place = (hashes % np.uint64(8 * len(bits))).astype(np.int64)
    return (np.frombuffer(bits, dtype=np.uint8)[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
