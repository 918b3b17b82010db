"""Bounded edit (Levenshtein) distance check for pairs of strings."""

from bisect import bisect_left


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether at most ``max_edits`` insertions, deletions and substitutions turn one string into the other.

    Uses Hyyrö's banded variant (2003) of Myers' bit-parallel algorithm. Bit vectors hold the deltas between the
    cells of a column that lie within ``max_edits`` of the diagonal, and the band shifts down by one row per column.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    longer, shorter = _strip_common_affixes(longer, shorter)

    band_mask = (1 << 2 * max_edits + 1) - 1
    last_diagonal_bit = 1 << max_edits + distance
    vertical_pos = band_mask & (band_mask << max_edits)
    vertical_neg = 0
    for top_row, character in enumerate(shorter, -max_edits):
        match_mask, row = 0, max(top_row, 0) - 1
        while (
            row := longer.find(character, row + 1, top_row + 2 * max_edits + 1)
        ) >= 0:
            match_mask |= 1 << row - top_row
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        if (
            not diagonal_zero & last_diagonal_bit
            and (distance := distance + 1) > max_edits
        ):
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _strip_common_affixes(longer: str, shorter: str) -> tuple[str, str]:
    prefix_len = bisect_left(
        range(1, len(shorter) + 1), True, key=lambda n: longer[:n] != shorter[:n]
    )
    suffix_len = bisect_left(
        range(1, len(shorter) - prefix_len + 1),
        True,
        key=lambda n: longer[-n:] != shorter[-n:],
    )
    return (
        longer[prefix_len : len(longer) - suffix_len],
        shorter[prefix_len : len(shorter) - suffix_len],
    )
