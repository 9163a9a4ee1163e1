"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network whose halves are the digits at even and odd positions.

    Each round adds a SHA-256 hash of the key and one half to the other half, digit by digit. A round is
    invertible regardless of the hash value, so distinct inputs never collide.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Map ``digits``, each below its radix, to digits in the same radices. Each ``domain`` has its own permutation."""
        first_round, last_round, sign = (
            (NUM_ROUNDS - 1, 0, -1) if self.inverse else (0, NUM_ROUNDS - 1, 1)
        )

        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws(":", seed, position), 256), 1, 14), 16, 10
                ).cast("long")
                shifted = pmod(digit + sign * offset, get(radices, position))
                return when(position % 2 == round_index % 2, shifted).otherwise(digit)

            fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2).cast(
                "array<string>"
            )
            message = concat_ws(
                ":", lit(self.key), lit(domain), size(state), round_index, fixed_half
            )
            return let(
                sha2(message, 256),
                lambda seed: transform(state, lambda x, i: shift_digit(seed, x, i)),
            )

        return aggregate(
            sequence(lit(first_round), lit(last_round)),
            digits.cast("array<long>"),
            apply_round,
        )
