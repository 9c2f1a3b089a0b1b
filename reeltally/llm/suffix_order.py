"""Compute longest previous factors (LPF) of aligned text pieces using suffix arrays.

Among the suffixes that start before a given suffix, the one with the longest common prefix (LCP)
is its nearest predecessor or successor in suffix order (Crochemore and Ilie, 2008).
"""

import numpy as np

from reeltally.llm.arrays import run_start_mask


def longest_previous_factors(
    text: np.ndarray,
    groups: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    n_columns: int,
) -> np.ndarray:
    """Return each row's longest match length with an earlier row at the first ``n_columns`` offsets.

    Row ``r`` holds the bytes ``text[r, starts[r]:ends[r]]``, zero-padded on both sides, and every
    row must cover column ``n_columns - 1``. Rows are only compared within the same group and at the
    same column. One column's suffixes are sorted directly; the order of each preceding column is
    induced from the next.
    """
    lpf = np.zeros((n_columns, len(text)), np.min_scalar_type(text.shape[1]))
    group_keys = np.unique(groups, return_inverse=True)[1] << 8
    columns = np.ascontiguousarray(text[:, :n_columns].T)
    order, lcp = _sort_suffixes(
        text[:, n_columns - 1 :], group_keys, ends - (n_columns - 1)
    )
    lcp = lcp.astype(lpf.dtype)
    for column in reversed(range(n_columns)):
        if column < n_columns - 1:
            keys = (group_keys + columns[column])[order]
            order, lcp = _extend_suffixes(order, lcp, keys, starts[order] <= column)
        if not len(order):
            break
        predecessor_lcp = _lcp_with_previous_smaller(order, lcp)
        successor_lcp = _lcp_with_previous_smaller(
            order[::-1].copy(), np.roll(lcp[::-1], 1)
        )
        lpf[column, order] = np.maximum(predecessor_lcp, successor_lcp[::-1])
    return lpf.T


def _sort_suffixes(
    text: np.ndarray, groups: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in suffix order and each row's LCP length with its predecessor."""
    strings = np.ascontiguousarray(text).view(f"S{text.shape[1]}").ravel()
    order = np.lexsort((lengths, strings, groups)).astype(np.int32)
    text, lengths = text[order], lengths[order]
    is_mismatch = np.ones((len(text), text.shape[1] + 1), bool)
    np.not_equal(text[1:], text[:-1], out=is_mismatch[1:, :-1])
    lcp = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )
    return order, np.where(run_start_mask(groups[order]), 0, lcp)


def _extend_suffixes(
    order: np.ndarray, lcp: np.ndarray, keys: np.ndarray, is_active: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend the byte in each active suffix's key and return the new order and LCP array."""
    ranks = np.flatnonzero(is_active)
    ranks = ranks[np.argsort(keys[ranks], kind="stable")]
    # For adjacent suffixes with equal keys, the LCP is 1 + the minimum LCP between their old ranks.
    range_min = np.minimum.reduceat(np.roll(lcp, -1), ranks)
    return order[ranks], np.where(
        run_start_mask(keys[ranks]), 0, np.roll(range_min, 1) + 1
    )


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix at a smaller position.

    Uses exponential search, vectorised over all suffixes: skip 1, 2, 4, ... larger positions until
    a smaller one is in range, then narrow down using the same range-minimum tables in reverse.
    """
    match_lengths = lcp.copy()
    cursor = np.arange(-1, len(positions) - 1)

    def try_advance(
        ranks: np.ndarray, step: int, min_position: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        can_advance = min_position[cursor[ranks]] > positions[ranks]
        ranks = ranks[can_advance]
        match_lengths[ranks] = np.minimum(match_lengths[ranks], min_lcp[cursor[ranks]])
        cursor[ranks] -= step
        return can_advance

    active = np.flatnonzero((lcp > 0) & (np.roll(positions, 1) > positions))
    levels, step, tables = [], 1, (positions, lcp)
    while len(active):
        advanced = try_advance(active, step, *tables)
        levels.append((step, tables, active[~advanced]))
        active = active[advanced & (match_lengths[active] > 0)]
        tables = tuple(
            np.concatenate((t[:step], np.minimum(t[step:], t[:-step]))) for t in tables
        )
        step *= 2
    for step, tables, stopped in reversed(levels):
        try_advance(active, step, *tables)
        active = np.concatenate((active, stopped))
    return match_lengths
