"""Tokenize batches of texts into flat arrays of words, splitting on ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Spark regular expression that matches one word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    `codes` holds indices into `vocabulary`, concatenated across texts. `lengths` holds the word
    count of each text.
    """

    vocabulary: pa.Array | np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Build from texts that are already split (e.g. into lines), dropping empty tokens."""
        tokens = lists.flatten()
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(non_empty).dictionary_encode()
        lengths = run_sums(
            arrow_to_numpy(non_empty), arrow_to_numpy(pc.list_value_length(lists))
        )
        return cls(encoded.dictionary, arrow_to_numpy(encoded.indices), lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return positions_in_runs(self.lengths)

    def filter(self, mask: np.ndarray) -> "Words":
        return Words(self.vocabulary, self.codes[mask[self.owners]], self.lengths[mask])

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum `vocab_values` (one value per vocabulary entry) over the words of each text."""
        return run_sums(arrow_to_numpy(vocab_values)[self.codes], self.lengths)

    def hashed(self) -> "Words":
        """Return the same words as 64-bit hashes, which are stable across batches."""
        tokens = arrow_to_numpy(self.vocabulary.cast(pa.large_binary()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )
        return Words(hashes, self.codes, self.lengths)

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each hashed word, truncated at the start of its text."""
        word_hashes = self.vocabulary[self.codes]
        ngram_hashes = word_hashes
        text_starts = run_offsets(self.lengths)[self.lengths > 0]
        for _ in range(n - 1):
            prefix_hashes = np.roll(ngram_hashes, 1) * _HASH_MULTIPLIER
            prefix_hashes[text_starts] = 0
            ngram_hashes = (
                prefix_hashes ^ (prefix_hashes >> np.uint64(32))
            ) + word_hashes
        return ngram_hashes


def arrow_to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run."""
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(lengths.sum()) - np.repeat(run_offsets(lengths), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of integers. Empty runs sum to 0."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Sorting is several times faster than NumPy's hash table."""
    return np.unique(values, return_counts=True)[0]


def runs_to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive run of an array into one binary value."""
    offsets = (
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]) * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def binary_to_runs(
    values: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and run lengths. Inverse of `runs_to_binary`."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, np.diff(offsets) // flat.itemsize
