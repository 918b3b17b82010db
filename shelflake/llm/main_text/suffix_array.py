"""Find substrings shared by many pages, using a suffix array over their concatenated tokens."""

import numpy as np

from shelflake.llm.support.arrays import is_run_start


def build_suffix_array(
    tokens: np.ndarray, ends: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens, using prefix doubling (Manber and Myers, 1990).

    Suffix ``i`` stops at ``ends[i]``, the end of its page. Returns the sorted positions and the interval id of each,
    where an interval is a run of suffixes that share those tokens. Every longer repeat is a chain of such intervals,
    so sorting deeper would not cover any additional tokens.
    """
    positions = np.arange(len(tokens))
    keys = tokens
    ranks = np.empty(len(tokens), np.int64)
    sorted_depth = 1
    while True:
        suffixes = np.argsort(keys)
        intervals = np.cumsum(is_run_start(keys[suffixes]))
        if sorted_depth >= depth:
            return suffixes, intervals
        ranks[suffixes] = intervals
        step = min(sorted_depth, depth - sorted_depth)
        next_ranks = np.where(
            positions + step < ends, ranks.take(positions + step, mode="clip"), 0
        )
        keys = ranks * (len(tokens) + 1) + next_ranks
        sorted_depth = sorted_depth + step


def count_pages_per_token(
    tokens: np.ndarray, page_indices: np.ndarray, content_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each token, the highest distinct page count of any covering substring of at least ``length`` tokens.

    ``page_indices`` holds each token's page index, in ascending order. Pages with equal ``content_ids`` count once.
    """
    suffixes, intervals, page_counts = _count_interval_pages(
        tokens, page_indices, content_ids, length
    )
    counts_by_start = np.zeros(len(tokens), np.int64)
    counts_by_start[suffixes] = page_counts[intervals]
    return max_covering_count(counts_by_start, length)


def count_substrings(
    tokens: np.ndarray, page_indices: np.ndarray, content_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the distinct page count for each distinct substring of ``length`` tokens."""
    suffixes, intervals, page_counts = _count_interval_pages(
        tokens, page_indices, content_ids, length
    )
    is_first = is_run_start(intervals)
    return suffixes[is_first], page_counts[intervals[is_first]]


def max_covering_count(counts_by_start: np.ndarray, length: int) -> np.ndarray:
    """Return the maximum count among the substrings covering each token, given counts indexed by start position."""
    support = counts_by_start.copy()
    for offset in range(1, length):
        np.maximum(support[offset:], counts_by_start[:-offset], out=support[offset:])
    return support


def _count_interval_pages(
    tokens: np.ndarray, page_indices: np.ndarray, content_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted suffixes of at least ``length`` tokens, their intervals, and distinct page counts per interval."""
    ends = np.cumsum(np.bincount(page_indices))[page_indices]
    suffixes, intervals = build_suffix_array(tokens, ends, length)
    occurrence_keys = np.sort(
        intervals * len(content_ids) + content_ids[page_indices[suffixes]]
    )
    page_counts = np.bincount(
        occurrence_keys[is_run_start(occurrence_keys)] // len(content_ids)
    )
    has_min_length = suffixes + length <= ends[suffixes]
    return suffixes[has_min_length], intervals[has_min_length], page_counts
