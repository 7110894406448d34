"""Banded edit distance, computed column by column with the bit-vector algorithm of Myers (1999)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

STRIP_COLUMNS = 512


def within_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Only the diagonals reachable within that distance are computed. Columns are processed in strips. The bit
    vectors ``vp`` and ``vn`` hold the positive and negative vertical deltas of the band's rows in the current strip.
    """
    rows, columns = (left, right) if len(left) >= len(right) else (right, left)
    length_diff = len(rows) - len(columns)
    if length_diff > max_distance or not columns:
        return length_diff <= max_distance
    margin = (max_distance - length_diff) // 2
    top = bottom = distance_at_top = vp = vn = 0
    for start in range(0, len(columns), STRIP_COLUMNS):
        strip = columns[start : start + STRIP_COLUMNS]
        new_top = max(0, start - margin)
        new_bottom = min(len(rows), start + len(strip) + length_diff + margin)
        vp |= ((1 << new_bottom - bottom) - 1) << bottom - top
        dropped_rows_mask = (1 << new_top - top) - 1
        distance_at_top += (
            (vp & dropped_rows_mask).bit_count()
            - (vn & dropped_rows_mask).bit_count()
            + len(strip)
        )
        vp, vn = _advance_strip(
            vp >> new_top - top, vn >> new_top - top, rows[new_top:new_bottom], strip
        )
        top, bottom = new_top, new_bottom
    return distance_at_top + vp.bit_count() - vn.bit_count() <= max_distance


def _advance_strip(
    vp: int, vn: int, rows: Sequence[Hashable], strip: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the vertical deltas after processing ``strip``, assuming a horizontal delta of +1 in the row above."""
    match_masks = dict.fromkeys(strip, 0)
    for bit, symbol in enumerate(rows):
        if symbol in match_masks:
            match_masks[symbol] |= 1 << bit
    all_rows_mask = (1 << len(rows)) - 1
    for symbol in strip:
        match_mask = match_masks[symbol]
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = (vn | ((diagonal_zero | vp) ^ all_rows_mask)) << 1 | 1
        hn = (vp & diagonal_zero) << 1
        vp = (hn | ((diagonal_zero | hp) ^ all_rows_mask)) & all_rows_mask
        vn = hp & diagonal_zero & all_rows_mask
    return vp, vn
