"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network (Black and Rogaway, 2002) whose two halves are the digits at
even and odd positions. Each round adds a SHA-256 function of the key and one half to the other
half, digit by digit and modulo each digit's radix. Every round can be inverted by subtraction, so
the network is a bijection on exactly the given domain and needs no cycle walking.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    transform,
    when,
)

from storytide.llm.expressions import let

NUM_PASSES = 10


@dataclass(frozen=True)
class FeistelCipher:
    """The permutation defined by ``key`` and ``tweak``. Set ``inverse`` to decrypt."""

    key: str
    tweak: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Apply the permutation to a digit array, where ``0 <= digits[i] < radices[i]``."""
        rounds = sequence(lit(0), lit(NUM_PASSES - 1))
        return let(
            radices,
            lambda bound_radices: aggregate(
                reverse(rounds) if self.inverse else rounds,
                digits.cast("array<int>"),
                lambda state, round_index: self._mixed(
                    state, bound_radices, round_index
                ),
            ),
        )

    def _mixed(self, digits: Column, radices: Column, round_index: Column) -> Column:
        def in_active_half(position: Column) -> Column:
            return (position + round_index) % 2 == 0

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            digit_hash = conv(
                sha2(concat_ws("|", seed, position), 256).substr(1, 14), 16, 10
            )
            offset = (
                -digit_hash.cast("long") if self.inverse else digit_hash.cast("long")
            )
            shifted = pmod(digit + offset, radices[position]).cast("int")
            return when(in_active_half(position), shifted).otherwise(digit)

        other_half = F.filter(digits, lambda _, position: ~in_active_half(position))
        inputs = (lit(self.key), lit(self.tweak), round_index, radices, other_half)
        return let(
            sha2(concat_ws("|", *(value.cast("string") for value in inputs)), 256),
            lambda seed: transform(
                digits, lambda digit, position: shift_digit(seed, digit, position)
            ),
        )
