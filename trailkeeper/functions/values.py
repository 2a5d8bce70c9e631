"""Column expressions shared by several jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def parse_integer(text: Column, kind: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign; return null if the value is invalid or overflows `kind`."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(kind))


def is_failure() -> Column:
    """Return whether the event has a nonzero return code. A null return code is not a failure."""
    return F.coalesce(F.col("return_code") != 0, F.lit(False))


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` in a generator so it is not inlined into downstream filters and projections.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference,
    regardless of cost. A generator acts as an optimisation barrier.
    """
    return F.explode_outer(F.array(expr))


def bloom_position(
    key: Column, num_words: int, bits_per_key: int = 7
) -> tuple[Column, Column]:
    """Return the word index and bitmask for `key` in a blocked Bloom filter of `num_words` 64-bit words."""
    second_hash = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0)
    for index in range(bits_per_key):
        bit_offset = F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
        )
    return F.pmod(F.xxhash64(key), F.lit(num_words)), mask
