"""Banded alignment of two symbol sequences."""

import numpy as np

_UNREACHED = -(2**40)


def _extend_diagonals(
    a: np.ndarray, b: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance each diagonal's row in place past matching symbols, growing the lookahead while they keep matching."""
    active, stride = np.flatnonzero(rows >= 0), 2
    while len(active):
        lookahead = rows[active, None] + np.arange(stride)
        matches = a.take(lookahead, mode="clip") == b.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
        stride = min(16 * stride, max(2, 2**20 // max(len(active), 1)))


def banded_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> int | None:
    """Return the Levenshtein distance between two non-negative integer sequences, or None above ``max_distance``.

    Uses Ukkonen's algorithm: each additional edit widens the band of diagonals by one, and only the furthest row
    reached on each diagonal is stored. Diagonals that cannot reach the end within the remaining edits are pruned.
    """
    n_rows, n_columns = len(a), len(b)
    target_diagonal = n_columns - n_rows
    if abs(target_diagonal) > max_distance:
        return None
    a, b = np.append(a, -1), np.append(b, -2)
    furthest = np.full(2 * max_distance + 3, _UNREACHED)
    furthest[max_distance + 1] = -1
    for edits in range(max_distance + 1):
        remaining = max_distance - edits
        diagonals = np.arange(
            max(-edits, target_diagonal - remaining, -n_rows),
            min(edits, target_diagonal + remaining, n_columns) + 1,
        )
        band = diagonals + max_distance + 1
        rows = np.maximum(
            np.maximum(furthest[band], furthest[band + 1]) + 1, furthest[band - 1]
        )
        rows = np.minimum(rows, np.minimum(n_rows, n_columns - diagonals))
        _extend_diagonals(a, b, rows, diagonals)
        furthest[band] = rows
        if furthest[target_diagonal + max_distance + 1] == n_rows:
            return edits
    return None
