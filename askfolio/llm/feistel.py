"""Keyed permutations of an arbitrary integer range, built on a Feistel network.

The network uses two halves of equal radix and cycle walking to stay within the range (Black and
Rogaway, 2002). It follows the structure of NIST's FF1 but does not implement that certified cipher.
"""

import hashlib
import math

_ROUNDS = 10


class FeistelPermutation:
    """A permutation of ``range(size)`` determined by a key and a tweak."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._radix = math.isqrt(size - 1) + 1
        self._keyed = hashlib.blake2b(
            f"{tweak}:{size}:".encode(), key=hashlib.sha256(key).digest()
        )

    def shift(self, value: int, steps: int) -> int:
        """Advance ``value`` by ``steps`` along a single keyed cycle through the whole range.

        Unlike the plain permutation, a one-step shift has no fixed points.
        """
        return self.backward((self.forward(value) + steps) % self.size)

    def forward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._radix)
            for round_no in range(_ROUNDS):
                left, right = right, (left + self._mask(round_no, right)) % self._radix
            if (value := left * self._radix + right) < self.size:
                return value

    def backward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._radix)
            for round_no in reversed(range(_ROUNDS)):
                left, right = (right - self._mask(round_no, left)) % self._radix, left
            if (value := left * self._radix + right) < self.size:
                return value

    def _mask(self, round_no: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d:%d" % (round_no, half))
        return int.from_bytes(hasher.digest())
