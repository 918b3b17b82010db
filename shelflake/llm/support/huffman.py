"""Length-limited canonical Huffman codes. Codes are written most significant bit first."""

from functools import cached_property

import numpy as np

from shelflake.llm.support.arrays import lengths_to_offsets, is_run_start
from shelflake.llm.support.documents import require

# A code can start at any bit of a byte and must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Unused symbols get length 0. Among equally frequent symbols, the higher ids get the shorter codes.
    """
    used_symbols = np.flatnonzero(counts)
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    require(
        1 <= max_bits <= MAX_CODE_LENGTH,
        f"Codes can have between 1 and {MAX_CODE_LENGTH} bits",
    )
    require(
        len(used_symbols) <= 1 << max_bits,
        f"{len(used_symbols)} different ids do not fit into codes of {max_bits} bits",
    )

    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_symbols))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(2 * len(used_symbols) - 2, 1)
    for is_symbol in reversed(levels):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[used_symbols[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class CanonicalHuffmanCode:
    """A Huffman code defined by its code lengths alone. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths.astype(np.uint8)
        self._width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._symbols = used_symbols[
            np.argsort(lengths[used_symbols], kind="stable")
        ].astype(np.uint32)
        self._table_rows = 1 << self._width - lengths[self._symbols].astype(np.int64)

    def encode(self, symbols: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded payload and its checkpoints, the bit offsets of every ``interval``-th symbol."""
        offsets = lengths_to_offsets(self._lengths.take(symbols))
        starts = offsets[:-1]
        total_bits = int(offsets[-1])
        # Position each code in a 64-bit value aligned to its 32-bit word, since it may overflow into the next word.
        shifted_codes = self._left_aligned.take(symbols) >> (starts & 31).view(
            np.uint64
        )
        double_words = np.add.reduceat(
            shifted_codes, np.flatnonzero(is_run_start(starts >> 5))
        )
        words = np.zeros(len(double_words) + 1, np.uint32)
        words[:-1] = double_words >> 32
        words[1:] |= double_words.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (total_bits + 7) // 8],
            starts[::interval],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, interval: int
    ) -> np.ndarray:
        """Decode ``interval`` symbols from each checkpoint by table lookup, vectorized across checkpoints.

        Symbols past the end of the payload are arbitrary, and the caller must truncate them.
        """
        windows = np.ndarray(
            len(payload) + 1, ">u4", payload + bytes(4), strides=(1,)
        ).astype(np.int64)
        symbol_table, length_table = self._table
        decoded = np.empty((interval, len(checkpoints)), np.uint32)
        offsets = checkpoints.astype(np.int64)
        for symbols in decoded:
            shifts = 32 - self._width - (offsets & 7)
            next_bits = (
                windows.take(offsets >> 3, mode="clip") >> shifts
                & (1 << self._width) - 1
            )
            symbol_table.take(next_bits, out=symbols, mode="clip")
            offsets += length_table.take(next_bits, mode="clip")
        return decoded.T.ravel()

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[self._symbols] = (
            lengths_to_offsets(self._table_rows)[:-1].astype(np.uint64)
            << 64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from each bit pattern of the longest code's width to its first symbol and code length."""
        symbols = np.repeat(self._symbols, self._table_rows)
        return symbols, self._lengths[symbols]
