"""Vectorized tokenization and hashing of text batches, with no per-token Python objects."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.llm import arrays

# Byte-level character classes for tokenization. None of them splits a multi-byte UTF-8 character.
NON_WHITESPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
ALPHABETIC = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"

_LINE_FEED = 10


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ``data``. The spans of text ``i`` start at span index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return arrays.counts_to_row_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in eight-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) // 8
        byte_offsets = arrays.concat_ranges(0, n_chunks) * 8
        remaining = np.repeat(lengths, n_chunks) - byte_offsets
        chunks = arrays.sliding_uint64(self.data)[
            np.repeat(self.starts, n_chunks) + byte_offsets
        ]
        chunks <<= (np.maximum(8 - remaining, 0) * 8).astype(np.uint64)
        chunks ^= remaining.astype(np.uint64) * arrays.GOLDEN_GAMMA
        chunk_hashes = arrays.mix64(chunks) * (2 * remaining + 1).astype(np.uint64)
        return arrays.row_sums(chunk_hashes, arrays.counts_to_offsets(n_chunks))

    def cut(
        self, first: np.ndarray | slice, last: np.ndarray | slice | None = None
    ) -> pa.Array:
        """Extract the bytes of each span in ``first``, extended through ``last`` if given."""
        return slice_bytes(
            self.data, self.starts[first], self.ends[first if last is None else last]
        )


@dataclass(frozen=True)
class Texts:
    """A UTF-8 buffer of texts, each terminated by a line feed. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column."""
        filled = column.cast(pa.binary()).fill_null(b"")
        offsets, data = arrays.from_binary_column(
            pc.binary_join_element_wise(filled, b"", b"\n")
        )
        return cls(data, offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def matches(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the bytes that match a character class."""
        lookup_table = bytearray(256)
        for match in re.finditer(pattern.encode(), bytes(range(256))):
            lookup_table[match.start()] = 1
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def words(self, pattern: str = NON_WHITESPACE) -> Spans:
        """Tokenize the texts into maximal runs of bytes that match a character class."""
        boundaries = np.flatnonzero(np.diff(self.matches(pattern), prepend=False))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Split the texts on line feeds. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == _LINE_FEED)
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte ranges of ``data``, which may overlap, into a binary column."""
    lengths = ends - starts
    return arrays.to_binary_column(
        arrays.counts_to_offsets(lengths), data[arrays.concat_ranges(starts, lengths)]
    )
