"""Hashed blocking keys for matching sequences within a small edit distance."""

from collections.abc import Iterator
from itertools import product

import numpy as np

from lapsewatch.llm.arrays import Ragged, RollingHash, mix_hash64

_GAP_HASH = mix_hash64(np.ones(1, np.uint64))


def iter_deletion_hashes(
    symbols: np.ndarray, max_edits: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield the hashes of a sequence's full deletion neighbourhood in batches of bounded size.

    Each variant has ``max_edits`` gap markers, each replacing zero or one symbol. The markers
    ensure that two sequences share a variant if and only if they are within ``max_edits`` edits;
    without them, sequences up to twice that distance would also match. A sequence of length n has
    about (2n) ** max_edits / max_edits! variants.
    """
    if max_edits > 1:
        for position, num_deleted in product(range(start, len(symbols) + 1), (0, 1)):
            if position + num_deleted <= len(symbols):
                variant = np.concatenate(
                    [symbols[:position], _GAP_HASH, symbols[position + num_deleted :]]
                )
                yield from iter_deletion_hashes(variant, max_edits - 1, position + 1)
        return
    hasher = RollingHash(symbols)
    positions = np.arange(start, len(symbols) + 1)
    prefixes = (
        hasher.of(np.zeros_like(positions), positions)
        + _GAP_HASH * hasher.powers[positions]
    )
    suffixes = hasher.of(positions, np.full_like(positions, len(symbols)))
    shifts = hasher.powers[positions + 1]
    yield np.concatenate(
        [prefixes + shifts * suffixes, prefixes[:-1] + shifts[:-1] * suffixes[1:]]
    )


def blocking_keys(sequences: Ragged, max_edits: int) -> np.ndarray:
    """Compute blocking keys such that any two sequences within ``max_edits`` edits share a key.

    If the shorter sequence is split into ``max_edits + 1`` segments, at least one appears unchanged
    in the longer one, with its shift bounded by the edits on either side (Li et al., "Pass-Join",
    2011). Every sequence must have a length of at least ``max_edits``.
    """
    hasher = RollingHash(sequences.values)
    row_starts = sequences.offsets[:-1]
    num_segments = max_edits + 1
    keys = []
    for length_diff, segment in product(range(num_segments), repeat=2):
        shorter_lengths = sequences.lengths - length_diff
        start, end = (
            row_starts + shorter_lengths * boundary // num_segments
            for boundary in (segment, segment + 1)
        )
        segment_tag = mix_hash64(
            (shorter_lengths * num_segments + segment).astype(np.uint64)
        )
        remaining_edits = max_edits - segment
        for shift in range(
            max(-segment, length_diff - remaining_edits),
            min(segment, length_diff + remaining_edits) + 1,
        ):
            keys.append(hasher.of(start + shift, end + shift) ^ segment_tag)
    return np.stack(keys, axis=1)


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    if not len(mismatches):
        return abs(len(a) - len(b)) <= max_edits
    first_mismatch = mismatches[0]
    return max_edits > 0 and any(
        within_edit_distance(
            a[first_mismatch + skip_a :], b[first_mismatch + skip_b :], max_edits - 1
        )
        for skip_a, skip_b in ((1, 1), (1, 0), (0, 1))
    )
