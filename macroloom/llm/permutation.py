"""Pseudorandom permutations of ``0..size-1`` that can be computed independently for each row.

A Feistel network permutes the smallest perfect-square domain that contains the range: a value is
split into two digits, and each round adds a keyed hash of one to the other. An out-of-range result
is permuted again until it is in range (*cycle walking*), which keeps the mapping bijective.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from macroloom.functions.core import bind_once, integer_divide

_ROUNDS = 8


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map an index below ``size`` to its position in the permutation determined by ``key``."""

    def feistel(initial: Column, radix: Column) -> Column:
        def apply_round(value: Column, round_number: Column) -> Column:
            high = integer_divide(value, radix)
            low = value % radix
            return (
                low * radix
                + (high + _round_function(low, round_number, radix, key)) % radix
            )

        return aggregate(sequence(lit(1), lit(_ROUNDS)), initial, apply_round)

    return _cycle_walk(index, size, feistel)


def unpermute(position: Column, size: Column, key: Column) -> Column:
    """Invert ``permute``, mapping a position back to its original index."""

    def inverse_feistel(initial: Column, radix: Column) -> Column:
        def invert_round(value: Column, round_number: Column) -> Column:
            high = integer_divide(value, radix)
            low = value % radix
            return (
                pmod(low - _round_function(high, round_number, radix, key), radix)
                * radix
                + high
            )

        return aggregate(sequence(lit(_ROUNDS), lit(1)), initial, invert_round)

    return _cycle_walk(position, size, inverse_feistel)


def _round_function(
    digit: Column, round_number: Column, radix: Column, key: Column
) -> Column:
    return pmod(xxhash64(key, round_number, digit), radix)


def _cycle_walk(
    start: Column, size: Column, network: Callable[[Column, Column], Column]
) -> Column:
    """Apply the Feistel network until the value is below ``size``.

    A walk visits each out-of-range value in the domain at most once, which bounds its length. There
    are up to about ``2 * sqrt(size)`` such values, and at most that many walks need a second step.
    """
    radix = ceil(sqrt(size))

    def step(value: Column, _: Column) -> Column:
        return when(value < size, value).otherwise(network(value, radix))

    def walk_until_in_range(value: Column) -> Column:
        steps = sequence(lit(1).cast("bigint"), radix * radix - size)
        return when(value < size, value).otherwise(aggregate(steps, value, step))

    return bind_once(network(start.cast("bigint"), radix), walk_until_in_range)
