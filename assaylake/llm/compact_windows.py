"""Compact windows (Peng, Wang and Deng, 2023): a compressed form of the min-hashes of all long passages in a text.

The root of a Cartesian tree over the token hashes is their minimum, so it is the min-hash of every passage that
contains it. All other passages lie entirely in the left or right subtree, where this holds recursively. A *compact
window* is a node plus the span of its subtree. Only about ``2 n / width`` nodes per text span ``width`` tokens.
"""

import numpy as np

from assaylake.arrays import parent_indices

# Break hash ties by token position times this odd constant, which keeps the tree shallow on runs of equal hashes.
_TIE_BREAK_MULTIPLIER = 0x9E3779B1
_TIE_BREAK_INVERSE = pow(_TIE_BREAK_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = (1 << 32) - 1


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a four-row array with the text index, start, center and end of nodes spanning at least ``width`` tokens.

    Tokens are compared by the upper 32 bits of their ``hashes``. Trees for all texts are built together, level by level.
    """
    positions = (
        np.arange(len(hashes)) - offsets[parent_indices(np.diff(offsets))]
    ).astype(np.uint64)
    sort_keys = np.append(
        hashes >> 32 << 32 | positions * _TIE_BREAK_MULTIPLIER & _LOW_32_MASK,
        np.uint64(0),
    )
    text_ids = np.arange(len(offsets) - 1)
    starts = offsets[:-1]
    ends = offsets[1:]
    levels = [np.empty((4, 0), np.int64)]
    while (has_min_width := ends - starts >= width).any():
        text_ids = text_ids[has_min_width]
        starts = starts[has_min_width]
        ends = ends[has_min_width]
        min_keys = np.minimum.reduceat(
            sort_keys[: ends[-1] + 1], _interleave(starts, ends)
        )[::2]
        centers = offsets[text_ids] + (
            min_keys * _TIE_BREAK_INVERSE & _LOW_32_MASK
        ).astype(np.int64)
        levels.append(np.stack([text_ids, starts, centers, ends]))
        text_ids = np.repeat(text_ids, 2)
        starts = _interleave(starts, centers + 1)
        ends = _interleave(centers, ends)
    return np.hstack(levels)


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
