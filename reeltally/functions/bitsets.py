"""Bitsets that pack nearby integers, such as a player's day numbers, into 64-bit words.

Grouping by :func:`word_base` and aggregating with :func:`bitset_agg` deduplicates like
``distinct``, but packs up to 64 members into one fixed-width row, so far fewer rows are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    lit,
    octet_length,
    sequence,
    when,
)

from reeltally.functions.numbers import as_column

WORD_SIZE = 64
SIGN_BIT = -(2**63)


def word_base(value: Column | str) -> Column:
    """Return the base of the word containing ``value``: the smallest integer it can hold."""
    return as_column(value).bitwiseAND(-WORD_SIZE)


def bitset_agg(value: Column | str) -> Column:
    """Aggregate values that share a word base into a bitset, or null if there are none."""
    return bit_or(_shift_mask(1, value))


def has_bit(bits: Column | str, value: Column | str) -> Column:
    """Check whether the bit for ``value`` is set. A null bitset is treated as empty."""
    return getbit(bits, _bit_position(value)).eqNullSafe(1)


def bits_below(bits: Column, value: Column) -> Column:
    return bits.bitwiseAND(bitwise_not(_shift_mask(-1, value)))


def bits_above(bits: Column, value: Column) -> Column:
    return bits.bitwiseAND(_shift_mask(-2, value))


def min_member(base: Column, bits: Column) -> Column:
    """Return the smallest member of a bitset, or null if it is empty."""
    position = bit_count(bits.bitwiseXOR(bits - 1)) - 1
    return base + when(bits == SIGN_BIT, WORD_SIZE - 1).when(bits != 0, position)


def max_member(base: Column, bits: Column) -> Column:
    """Return the largest member of a bitset, or null if it is empty."""
    return base + when(bits != 0, octet_length(F.bin(bits)) - 1)


def explode_bitset(df: DataFrame, output_col: str) -> DataFrame:
    """Explode the bitset in the ``word`` and ``bits`` columns into one row per member."""
    base, bits = col("word"), col("bits")
    candidates = sequence(min_member(base, bits), max_member(base, bits))
    return df.withColumn(output_col, explode(candidates)).filter(
        has_bit(bits, output_col)
    )


def _bit_position(value: Column | str) -> Column:
    return as_column(value).bitwiseAND(WORD_SIZE - 1)


def _shift_mask(mask: int, value: Column | str) -> Column:
    return call_function("shiftleft", lit(mask).cast("long"), _bit_position(value))
