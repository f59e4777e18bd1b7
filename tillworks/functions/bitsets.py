"""Integer bitsets stored as 64-bit `bigint` words.

Grouping by `word_index(n)` and aggregating `bit_or(bit_mask(n))` replaces a `distinct`: it uses
Spark's fast hash aggregate and shuffles up to 64 times fewer rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    length,
    lit,
    sequence,
    shiftright,
    transform,
)

WORD_BITS = 64


def word_index(value: Column) -> Column:
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    position = value.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def decode_word(word_idx: Column, bits: Column) -> Column:
    """Decode a bitset word into an ascending array of integers."""
    positions = sequence(lit(0), lit(WORD_BITS - 1))
    set_positions = F.filter(positions, lambda position: bit_get(bits, position) == 1)
    return transform(set_positions, lambda position: word_idx * WORD_BITS + position)


def highest_set_bit(word_idx: Column, bits: Column) -> Column:
    return word_idx * WORD_BITS + (length(F.bin(bits)) - 1)
