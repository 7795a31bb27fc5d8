"""Flat arrays of bytes and word hashes for vectorised text processing within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagetide.llm.arrays import (
    HASH_INCREMENT,
    is_repeated,
    counts_to_offsets,
    chunk_slices,
    concat_ranges,
    mix64,
    true_runs,
)

WHITESPACE = b" \t\n\v\f\r"
# The two byte classes that can define a word. Both include all non-ASCII bytes.
NON_WHITESPACE = bytes(byte for byte in range(256) if byte not in WHITESPACE)
ALPHANUMERIC = bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())

# Sized so that the arrays derived from one chunk fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
# Overhead added to each text's length, which caps the row count of a chunk of tiny texts.
_ROW_BYTES = 128
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer:
    """A batch of texts concatenated into one UTF-8 buffer, ``raw``, with a newline after each."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = counts_to_offsets(self.lengths + 1)[:-1]
        self.ends = self.starts + self.lengths
        # The padding allows an 8-byte read from any position.
        self.raw = b"\n".join([*texts, b"\n" * 8])
        self.data = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.lengths)

    def flags(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_set``."""
        table = np.zeros(256, bool)
        table[np.frombuffer(byte_set, np.uint8)] = True
        return np.frombuffer(self.raw.translate(table.tobytes()), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count each text's bytes that are in ``byte_set``, which must not contain a newline."""
        return np.add.reduceat(
            self.flags(byte_set), self.starts, dtype=np.int32
        ).astype(np.int64)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def packed(
        self, positions: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack ``lengths`` bytes (at most eight) from each position into a 64-bit integer."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        return uint64_view[positions] & _PREFIX_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        lengths = ends - starts
        hashes = mix64(
            self.packed(starts, lengths) - lengths.view(np.uint64) * HASH_INCREMENT
        )
        long_ranges = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_ranges] - 1) // 8
        range_indices = long_ranges.repeat(extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = self.packed(
            starts[range_indices] + offsets, lengths[range_indices] - offsets
        )
        np.add.at(
            hashes,
            range_indices,
            mix64(blocks + offsets.view(np.uint64) * HASH_INCREMENT),
        )
        return hashes

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the contents of the byte ranges as an Arrow binary array."""
        spans = map(slice, starts.tolist(), ends.tolist())
        return pa.array([self.raw[span] for span in spans], pa.binary())


class Words:
    """The words of a batch of texts, in order. A word is a maximal run of ``word_bytes``."""

    def __init__(self, texts: TextBuffer, word_bytes: bytes = NON_WHITESPACE):
        self.starts, self.ends = true_runs(texts.flags(word_bytes))
        self.hashes = texts.hashes(self.starts, self.ends)
        self.counts = np.diff(np.searchsorted(self.starts, texts.ends), prepend=0)
        self.owners = np.arange(len(texts)).repeat(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return concat_ranges(0, self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.counts.cumsum().repeat(self.counts) - np.arange(len(self))

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or an index array."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def grams(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        slots = np.arange(len(self)) + self.owners * (size - 1)
        length = len(self) + len(self.counts) * (size - 1)
        padded = np.zeros(length + size, np.uint64)
        padded[slots] = self.hashes
        ngrams = padded[:length].copy()
        for offset in range(1, size):
            ngrams *= HASH_INCREMENT
            ngrams += padded[offset : offset + length]
        return mix64(ngrams[slots])

    def in_repeats(self, size: int) -> np.ndarray:
        """Return a mask of the words covered by a ``size``-word n-gram repeated in their text."""
        ngram_starts = np.flatnonzero(self.remaining() >= size)
        duplicate_starts = ngram_starts[
            is_repeated((self.grams(size) + self.owners.view(np.uint64))[ngram_starts])
        ]
        covered = np.zeros(len(self), bool)
        for offset in range(size):
            covered[duplicate_starts + offset] = True
        return covered


def iter_text_chunks(
    column: pa.Array, lower: bool = False
) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield a column in small ``(row slice, texts)`` chunks. ``lower`` maps A-Z to a-z."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    for rows in chunk_slices(
        pc.binary_length(column).to_numpy() + _ROW_BYTES, _CHUNK_BYTES
    ):
        texts = column[rows].to_pylist()
        yield rows, TextBuffer([text.lower() for text in texts] if lower else texts)
