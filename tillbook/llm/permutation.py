"""Seeded permutation of an integer range, as a column expression that needs no lookup table or shuffle.

Uses the generalised Feistel cipher with cycle walking from Black and Rogaway, "Ciphers with Arbitrary
Finite Domains" (2002).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

_FEISTEL_ROUNDS = 6


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient without an intermediate cast to double."""
    return call_function("div", dividend, lit(divisor))


def permute(index: Column, size: Column, seed: Column) -> Column:
    """Map `index` to its position in the permutation of `[0, size)` determined by `seed`.

    The cipher's domain size is the smallest perfect square that is at least `size`. Out-of-range results are
    re-encrypted until they are in range (cycle walking), which takes at most domain size minus `size` steps.
    """
    radix = greatest(ceil(sqrt(size)), lit(1))

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        left = integer_divide(value, radix)
        right = value % radix
        return (
            right * radix
            + (left + pmod(xxhash64(seed, round_number, right), radix)) % radix
        )

    def encrypt(
        value: Column, finish: Callable[[Column], Column] | None = None
    ) -> Column:
        return aggregate(
            sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, apply_feistel_round, finish
        )

    def encrypt_if_out_of_range(value: Column, _: Column) -> Column:
        return when(value < size, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        steps = sequence(lit(1), radix * radix - size)
        return when(value < size, value).otherwise(
            aggregate(steps, value, encrypt_if_out_of_range)
        )

    return encrypt(index.cast("long"), finish=cycle_walk)
