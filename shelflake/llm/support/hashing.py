"""Vectorized 64-bit hashing of byte spans and sliding windows. All arithmetic wraps on overflow."""

import numpy as np

from shelflake.llm.support.arrays import lengths_to_offsets, concat_ranges

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Mix integers with the SplitMix64 finalizer. Each salt gives a different permutation."""
    mixed = values.astype(np.uint64, copy=False) + np.atleast_1d(salt + 1).astype(
        np.uint64
    ) * np.uint64(_BASE)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]`` in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], ~lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) >> 3
    offsets_from_end = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = mix64(
        uint64_view[np.repeat(ends[long_spans], tail_block_counts) - offsets_from_end],
        offsets_from_end,
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
    )
    return hashes


def window_hashes(token_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin rolling hash of every window of ``window_size`` consecutive token hashes."""
    num_windows = max(len(token_hashes) - window_size + 1, 0)
    prefix_sums = np.zeros(len(token_hashes) + 1, np.uint64)
    np.cumsum(
        token_hashes.view(np.uint64) * _powers(_BASE, len(token_hashes)),
        out=prefix_sums[1:],
    )
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * _powers(
        _INVERSE_BASE, num_windows
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
