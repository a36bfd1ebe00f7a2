"""Vectorized tokenization and hashing of text chunks, using flat arrays to avoid per-word Python code."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartlake.llm.tasks import expand_ranges, sizes_to_offsets

# Fibonacci hashing constant: 2^64 divided by the golden ratio, which is odd and has no regular bit pattern.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit integers."""
    mixed = first * _HASH_MULTIPLIER + second
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIER
    return mixed


def hashes_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to indices in a hash table with ``2**bits`` slots."""
    return (hashes >> (64 - bits)).view(np.int64)


def rolling_reduce(
    values: np.ndarray, window_size: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, by default to a hash, by merging overlapping subwindows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size = current_size + step
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(strings))


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their boundary offsets."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a byte translation table to non-null texts. The table must leave non-ASCII bytes unchanged."""
    data, offsets = get_utf8_buffers(texts)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        data.tobytes().translate(table)
    )
    return pa.StringArray.from_buffers(len(texts), *buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Those of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace: space and the characters from tab to carriage return."""
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.fill_null(""))
        )
        words = tokens.flatten()
        counts = pc.list_value_length(tokens).to_numpy()
        is_blank = pc.equal(pc.list_element(tokens, 0), "").to_numpy(
            zero_copy_only=False
        )
        encoded = pc.dictionary_encode(
            words.filter(pc.not_equal(words, "")) if is_blank.any() else words
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            sizes_to_offsets(counts - is_blank),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and flat start position of every window of ``window_size`` words within a text."""
        return expand_ranges(
            self.offsets[:-1], np.maximum(self.counts() - window_size + 1, 0)
        )

    def joined(self, positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` into space-separated texts, with ``sizes[i]`` words in text ``i``."""
        words = self.vocabulary.take(self.codes[positions])
        return pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), words),
            pa.scalar(" ", words.type),
        )
