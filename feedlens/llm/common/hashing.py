"""Vectorized hash functions for 64-bit integers, deterministic across processes."""

import numpy as np

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit key to one of 2**bits buckets using Fibonacci hashing."""
    product = keys.view(np.uint64) * GOLDEN_RATIO_64
    product >>= 64 - bits
    return product.view(np.int64)
