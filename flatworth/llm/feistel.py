"""Keyed permutations of ``range(size)`` that need no table, so every task can compute them on its own.

A Feistel network permutes the numbers below a square. Cycle-walking applies it again until the result is
below ``size``, which restricts the permutation to that range (Black and Rogaway, 2002).
"""

import hashlib
import math
import struct
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

_SECRET_ROUNDS = 10
_SHUFFLE_ROUNDS = 8
_MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class KeyedPermutation:
    """A permutation of a range of any size, with SHAKE-256 as round function. Each ``tweak`` gives another one."""

    key: bytes = field(repr=False)
    tweak: str
    size: int

    def forward(self, number: int) -> int:
        """The image of a number."""
        return self._walk(number, range(_SECRET_ROUNDS))

    def backward(self, number: int) -> int:
        """The number that has this image."""
        return self._walk(number, range(_SECRET_ROUNDS)[::-1])

    def along_cycle(self, number: int, steps: int) -> int:
        """Move along the single cycle that lists all numbers in permuted order. No number is its own neighbour."""
        return self.backward((self.forward(number) + steps) % self.size)

    def _walk(self, number: int, rounds: range) -> int:
        half = _half_width(self.size)
        mask, n_bytes = (1 << half) - 1, (half + 7) // 8
        secret = (
            hashlib.sha256(self.key).digest() + f"{self.tweak}/{self.size:x}/".encode()
        )
        while True:
            left, right = number >> half, number & mask
            for step in rounds:
                noise = hashlib.shake_256(
                    secret + bytes([step]) + right.to_bytes(n_bytes)
                ).digest(n_bytes)
                left, right = right, left ^ (int.from_bytes(noise) & mask)
            number = right << half | left
            if number < self.size:
                return number


def permute_position(position: Column, size: int, key: str) -> Column:
    """A position's image, as a built-in expression. It mixes well, but is not meant to keep a secret.

    The network works on the least square that holds ``size``, so walks are short. Up to a size of 1,024, too few
    numbers lie outside for a walk to outlast its steps. Above, the chance is under 2 ** -250, and the job would fail.
    """
    side = math.isqrt(max(size, 1) - 1) + 1
    round_keys = struct.unpack(
        f"<{_SHUFFLE_ROUNDS}q",
        hashlib.shake_256(key.encode()).digest(8 * _SHUFFLE_ROUNDS),
    )

    def mix_halves(number: Column, round_key: Column) -> Column:
        left = call_function("div", number, lit(side))
        right = number % side
        return (
            right * side + (left + pmod(xxhash64(round_key, right), lit(side))) % side
        )

    def network(number: Column) -> Column:
        return aggregate(
            array(*(lit(each).cast("bigint") for each in round_keys)),
            number,
            mix_halves,
        )

    return aggregate(
        array_repeat(lit(0), _MAX_CYCLE_WALK_STEPS),
        network(position.cast("bigint")),
        lambda image, _: when(image < size, image).otherwise(network(image)),
        lambda image: when(image < size, image).otherwise(
            raise_error(f"a position found no image below {size}")
        ),
    )


def _half_width(size: int) -> int:
    return max(1, ((size - 1).bit_length() + 1) // 2)
