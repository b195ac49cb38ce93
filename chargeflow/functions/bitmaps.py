"""Bits that tell which keys were seen, in rows of 32,768 bits.

Spark's bitmap aggregates build and join the rows. Whole numbers are kept exactly, one bit
each. Texts are kept as a Bloom filter: four bits of one row each, so a text with a clear bit
is certainly new, while one with all bits set may be. At 2,048 texts to a row, one new text
in 400 looks seen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_BITS = 1 << 15
_BITS_PER_TEXT = 4


def number_part(number: Column) -> Column:
    """The row that holds a whole number's bit."""
    return F.floor(number / PART_BITS).cast("long")


def number_bit(number: Column) -> Column:
    """A whole number's place in its row."""
    return F.pmod(number, F.lit(PART_BITS)).cast("long")


def text_part(text: Column, parts: int) -> Column:
    """The row, of `parts`, that holds a text's bits."""
    return F.pmod(F.xxhash64(text), F.lit(parts)).cast("long")


def text_bits(text: Column) -> Column:
    """A text's places in its row."""
    hashed = F.xxhash64(F.lit(1), text)
    return F.array(*[F.pmod(F.shiftright(hashed, 15 * k), F.lit(PART_BITS)).cast("long") for k in range(_BITS_PER_TEXT)])


def is_set(bits: Column, place: Column) -> Column:
    """Whether the bit at a place of a row is set."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1
