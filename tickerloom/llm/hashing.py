"""Vectorized word hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.batches import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    return words, sizes_to_offsets(is_word)[parts.offsets.to_numpy()]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts like ``split_words``, returning a 64-bit hash in place of each word."""
    words, offsets = split_words(texts)
    return hash_strings(words.dictionary)[words.indices.to_numpy()], offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all inputs."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class RollingHasher:
    """Hashes any run of consecutive words in constant time, using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        num_words = len(word_hashes)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(num_words, GOLDEN_RATIO_64, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            num_words, pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64
        ).cumprod()

    def runs(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Hash the runs with the given starts and sizes; equal word sequences hash equally."""
        return mix64(
            (self._sums[starts + sizes] - self._sums[starts]) * self._unshift[starts]
        )
