"""A keyed permutation of 0..size-1 as a column expression (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").

A Feistel network permutes a domain of ``size`` values rounded up to a perfect square. An out-of-range result is fed
through the network again until it is in range, a technique known as cycle walking.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from doseledger.llm.corpus import int_div, let

_ROUNDS = 8


def permute(index: Column, size: Column, key: Column) -> Column:
    """Return the position of ``index`` under the permutation defined by ``key``."""
    radix = F.ceil(F.sqrt(size))

    def apply_round(value: Column, round_number: Column) -> Column:
        left, right = int_div(value, radix), value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(key, round_number, right), radix)) % radix
        )

    return _cycle_walk(
        index,
        size,
        radix,
        lambda x: F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), x, apply_round),
    )


def unpermute(position: Column, size: Column, key: Column) -> Column:
    """Invert ``permute``, returning the index that maps to ``position``."""
    radix = F.ceil(F.sqrt(size))

    def undo_round(value: Column, round_number: Column) -> Column:
        right = int_div(value, radix)
        mixed = value % radix
        return (
            F.pmod(mixed - F.pmod(F.xxhash64(key, round_number, right), radix), radix)
            * radix
            + right
        )

    return _cycle_walk(
        position,
        size,
        radix,
        lambda x: F.aggregate(F.sequence(F.lit(_ROUNDS), F.lit(1)), x, undo_round),
    )


def _cycle_walk(
    index: Column, size: Column, radix: Column, network: Callable[[Column], Column]
) -> Column:
    """Apply ``network`` until the result is below ``size``.

    A walk visits each out-of-range value at most once, so ``radix * radix - size`` extra steps always suffice.
    """

    def walk_into_range(initial: Column) -> Column:
        extra_steps = F.sequence(F.lit(1).cast("long"), radix * radix - size)
        result = F.aggregate(
            extra_steps,
            initial,
            lambda acc, _: F.when(acc < size, acc).otherwise(network(acc)),
        )
        return F.when(initial < size, initial).otherwise(result)

    return let(network(index.cast("long")), walk_into_range)
