"""Line segmentation and probe key generation for the similarity join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelflake.llm.support.arrays import to_list_array
from shelflake.llm.support.documents import require, sliced_udf
from shelflake.llm.support.hashing import hash_spans, mix64
from shelflake.llm.support.words import to_utf8_buffer


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for duplicate lines. Lines are trimmed of whitespace and compared by code point.

    Lines shorter than ``min_chars`` (by default only blank lines) are never duplicates. Other lines are duplicates if
    they are equal, or if both have at least ``min_fuzzy_chars`` characters and are within ``max_edits`` edits.
    """

    max_edits: int = 3
    min_chars: int = 1
    min_fuzzy_chars: int = 32

    def __post_init__(self) -> None:
        require(
            0 <= self.max_edits < self.min_fuzzy_chars,
            "A line needs more characters than edits",
        )
        require(
            1 <= self.min_chars <= self.min_fuzzy_chars,
            "min_chars must lie between 1 and min_fuzzy_chars",
        )


def build_probes(line: Column, config: LineDedupConfig) -> Column:
    """Return a line's probes as an array of (``key``, ``is_entry``) structs."""

    def build_probe_lists(lines: pa.Array) -> pa.Array:
        keys, line_indices, is_entry = compute_probe_keys(lines, config)
        order = np.argsort(line_indices, kind="stable")
        probes = pa.StructArray.from_arrays(
            [keys[order], is_entry[order]], ["key", "is_entry"]
        )
        return to_list_array(probes, np.bincount(line_indices, minlength=len(lines)))

    return sliced_udf(build_probe_lists, "array<struct<key long, is_entry boolean>>")(
        line
    )


def compute_probe_keys(
    lines: pa.Array, config: LineDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe keys, each key's line index, and whether it is an index entry (the line's own segment).

    Some segment ``i`` is unchanged, with at most ``i`` edits before it and ``max_edits - i`` after it. Half the
    segments are therefore anchored to each end of the line, and each can shift by at most the number of segments
    between it and that end. A line that requires an exact match gets a single key for its full text.
    """
    data, offsets = to_utf8_buffer(lines)
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    line_starts = np.searchsorted(char_offsets, offsets)
    lengths = np.diff(line_starts) - 1

    def hash_substrings(
        line_indices: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        segment: int,
        is_entry: bool,
    ) -> tuple:
        starts = line_starts[line_indices] + starts
        keys = mix64(
            hash_spans(data, char_offsets[starts], char_offsets[starts + widths]),
            segment,
        )
        return keys.view(np.int64), line_indices, np.full(len(line_indices), is_entry)

    short_indices = np.flatnonzero(
        (lengths >= config.min_chars) & (lengths < config.min_fuzzy_chars)
    )
    key_batches = [
        hash_substrings(
            short_indices,
            np.zeros_like(short_indices),
            lengths[short_indices],
            -1,
            False,
        )
    ]
    entry_widths = _segment_width(lengths, config)
    for length_delta in sorted({-config.max_edits, 0, config.max_edits}):
        widths = _segment_width(lengths + length_delta, config)
        should_probe = (lengths >= config.min_fuzzy_chars) & (
            (widths != entry_widths) | (length_delta == 0)
        )
        for segment in range(config.max_edits + 1):
            depth = min(segment, config.max_edits - segment)
            for shift in range(-depth, depth + 1):
                margins = depth * widths + shift
                line_indices = np.flatnonzero(
                    should_probe & (margins + widths <= lengths)
                )
                starts = margins if segment == depth else lengths - margins - widths
                key_batches.append(
                    hash_substrings(
                        line_indices,
                        starts[line_indices],
                        widths[line_indices],
                        segment,
                        length_delta == shift == 0,
                    )
                )
    return tuple(map(np.concatenate, zip(*key_batches)))


def _segment_width(lengths: np.ndarray, config: LineDedupConfig) -> np.ndarray:
    """Return the even-split width, rounded down to three significant bits so similar lengths mostly share an index."""
    even_width = np.maximum(lengths, config.min_fuzzy_chars) // (config.max_edits + 1)
    dropped_bits = np.maximum(np.frexp(even_width)[1] - 3, 0)
    return even_width >> dropped_bits << dropped_bits
