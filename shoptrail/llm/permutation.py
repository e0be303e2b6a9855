"""A keyed pseudorandom permutation of `range(count)` that any task can evaluate at any index without a lookup table."""

import hashlib
from dataclasses import dataclass

import numpy as np


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # The shifts and multipliers come from the SplitMix64 finalizer.
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next power of four, using cycle walking to keep results below `count`."""

    count: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self.count).any():
            raise ValueError(
                f"only the numbers from 0 to {self.count - 1} are permuted"
            )
        half_bits = ((self.count - 1).bit_length() + 1) // 2
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> shift
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ _mix_bits(right + subkey) & mask
            values[pending] = right << shift | left
            pending = pending[values[pending] >= self.count]
        return values.astype(np.int64)
