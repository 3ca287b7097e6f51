"""Convert Arrow batches of text to NumPy arrays of 64-bit hashes inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

_NON_WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\v\f\r"), invert=True)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_TOKEN_BYTES = 48
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


class Ragged:
    """A ragged array: variable-length rows stored in one flat array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths.astype(np.int64, copy=False)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, treating nulls as empty rows."""
        lengths = pc.list_value_length(list_array).fill_null(0)
        return cls(
            pc.list_flatten(list_array).to_numpy(zero_copy_only=False),
            lengths.to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], self.sums(mask))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``terms``, which has one entry per value."""
        non_empty = self.lengths > 0
        dtype = (
            np.result_type(terms, np.int64) if terms.dtype.kind != "f" else terms.dtype
        )
        totals = np.zeros((len(self), *terms.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.lengths)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(sorted_rows.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each row, or null for an empty row."""
        row_digests = [
            xxhash.xxh3_128_digest(row) if len(row) else None for row in self
        ]
        return pa.array(row_digests, pa.binary())

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list column. Hashes become signed, as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )


class Tokens:
    """A tokenized batch of texts, where a token is a maximal run of bytes in ``token_byte_mask``.

    Splits on whitespace by default. Null texts have no tokens.
    """

    def __init__(
        self, texts: pa.Array, token_byte_mask: np.ndarray = _NON_WHITESPACE_MASK
    ):
        # Pad with eight spaces to terminate each text's last token and keep 8-byte reads in bounds.
        padding, separator = (
            pa.scalar(literal, pa.large_binary()) for literal in (b" " * 8, b"")
        )
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), padding, separator, null_handling="replace"
        )
        _, offsets, data = padded.buffers()
        self._data = np.frombuffer(data, np.uint8)
        boundaries = np.flatnonzero(
            np.diff(token_byte_mask.take(self._data), prepend=False)
        )
        self._starts = np.ascontiguousarray(boundaries[0::2])
        self.sizes = boundaries[1::2] - self._starts
        text_starts = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Hash each text's tokens, using only the first ``prefix_bytes`` of each if given."""
        sizes = (
            self.sizes if prefix_bytes is None else np.minimum(self.sizes, prefix_bytes)
        )
        uint64_view = np.ndarray(
            max(len(self._data) - 7, 0), "<u8", self._data, strides=(1,)
        )
        first_block = uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix_hash64(first_block + sizes.astype(np.uint64) * np.uint64(_GOLDEN))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_TOKEN_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            next_block = (
                uint64_view[self._starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix_hash64(hashes[pending] ^ next_block)
            pending = pending[remaining_bytes > 8]
        for token_idx in pending:
            start = self._starts[token_idx]
            hashes[token_idx] = xxhash.xxh3_64_intdigest(
                self._data[start : start + sizes[token_idx]]
            )
        return Ragged(hashes, self.counts)


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes. Hashes any slice in constant time."""

    def __init__(self, symbols: np.ndarray):
        self.powers = _powers(_GOLDEN, len(symbols) + 2)
        self._inverse_powers = _powers(pow(_GOLDEN, -1, 1 << 64), len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.powers[:-2], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(_FIRST_MIXER)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MIXER)
    return values ^ values >> 31


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about ``chunk_bytes`` of ``text`` each, to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)
