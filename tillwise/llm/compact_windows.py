"""Group all passages of a text by min-hash using a Cartesian tree (Peng, Wang, Deng, 2023).

The root is the token with the minimum hash, so it is the min-hash of every passage containing it.
The tokens to its left and right form its subtrees. A node and its subtree define a
*compact window*. Only the few windows wide enough to contain a passage are built.
"""

from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import (
    Ragged,
    covered_intervals,
    mix,
    range_minima,
    concat_ranges,
    run_starts,
)

# Break ties by hashed position so that periodic text does not produce a deep tree.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


class CompactWindows(NamedTuple):
    """Windows ``[left, right)`` where every span containing ``centre`` has its min-hash there."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def compact_windows(hashes: Ragged, width: int) -> CompactWindows:
    """Return each row's Cartesian tree nodes spanning at least ``width`` tokens, in level order."""
    sort_keys = np.append(hashes.values, np.uint64(0)) >> np.uint64(32) << np.uint64(32)
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    left = hashes.offsets[:-1]
    right = hashes.offsets[1:]
    levels = []
    while len(left) or not levels:
        is_wide_enough = right - left >= width
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        position_hashes = range_minima(sort_keys, left, right).astype(np.uint32)
        centre = (position_hashes * np.uint32(_HASH_MULTIPLIER_INVERSE)).astype(
            np.int64
        )
        levels.append((left, centre, right))
        left, right = np.array([[left, centre + 1], [centre, right]]).reshape(
            2, -1, order="F"
        )
    return CompactWindows(*map(np.concatenate, zip(*levels)))


def find_windows_with_repeats(
    tokens: Ragged, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the windows of ``width`` tokens that contain a duplicate token.

    Return their sorted start positions and, for each window, the index into those positions of
    the first identical window in the same row.
    """
    order, is_repeat = _group_occurrences(tokens.values, tokens.owners)
    is_repeat[1:] &= np.diff(order) < width
    earlier = order[np.flatnonzero(is_repeat) - 1]
    later = order[is_repeat]
    rows = tokens.locate(later)[0]
    lows = np.maximum(later - width + 1, tokens.offsets[rows])
    highs = np.minimum(earlier, tokens.offsets[rows + 1] - width) + 1
    lows, highs = covered_intervals(lows[lows < highs], highs[lows < highs])
    starts = concat_ranges(lows, highs - lows)
    window_hashes = mix(tokens.locate(starts)[0].astype(np.uint64))
    for offset in range(width):
        window_hashes = mix(window_hashes + tokens.values[starts + offset])
    _, first_indices, groups = np.unique(
        window_hashes, return_index=True, return_inverse=True
    )
    return starts, first_indices[groups]


def marks(tokens: np.ndarray) -> np.ndarray:
    """Return a 64-bit Bloom filter mask for each token, with up to three bits set.

    A span cannot contain the token if its combined mask is missing any of those bits.
    """
    tokens, one = tokens.view(np.int64), np.int64(1)
    return one << (tokens & 63) | one << (tokens >> 6 & 63) | one << (tokens >> 12 & 63)


def nearby_repeat_masks(tokens: Ragged, radius: int) -> np.ndarray:
    """Return, for each position, a Bloom filter of its row's repeated tokens within ``radius``.

    A token counts as repeated if an equal token occurs within ``radius`` of it.
    """
    order, is_repeat = _group_occurrences(tokens.values, tokens.owners)
    is_repeat[1:] &= np.diff(order) <= radius
    repeated = order[is_repeat | np.roll(is_repeat, -1)]
    padded_positions = np.arange(len(tokens.values)) + radius * tokens.owners
    masks = np.zeros(len(padded_positions) + radius * len(tokens.offsets), np.int64)
    span = 1
    masks[padded_positions[repeated] + radius] = marks(tokens.values[repeated])
    while span <= 2 * radius:
        step = min(span, 2 * radius + 1 - span)
        masks = masks[:-step] | masks[step:]
        span = span + step
    return masks[padded_positions]


def sliding_overlap(left: Ragged, right: Ragged, width: int) -> Ragged:
    """Return the multiset intersection size of each pair of aligned windows in equal-length rows.

    Each token enters and leaves the window once. Sorting these events by value and then time
    gives each value's running count difference between the sides: its unmatched tokens.
    """
    size = len(left.values)
    bits = np.uint64((2 * (size + width)).bit_length())
    times = np.arange(size, dtype=np.uint64) << np.uint64(1)
    specs = ((left, 1), (right, 0), (left, 2 * width), (right, 2 * width + 1))
    events = np.concatenate(
        [side.values << bits | times + np.uint64(code) for side, code in specs]
    )
    codes = np.sort(events).view(np.int64) & ((1 << int(bits)) - 1)
    abs_diff = np.abs(np.cumsum(2 * (codes & 1) - 1))
    unmatched = np.cumsum(np.bincount(codes >> 1, np.diff(abs_diff, prepend=0))).astype(
        np.int64
    )
    overlap = Ragged(width - unmatched // 2, left.offsets)
    return overlap.cut(left.offsets[:-1] + width - 1, left.lengths - width + 1)


def _group_occurrences(
    values: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions sorted by value and then position, along with a repeat mask.

    The mask marks entries that have the same value and row as the previous entry.
    """
    bits = np.uint64(len(values).bit_length())
    sorted_keys = np.sort(values << bits | np.arange(len(values), dtype=np.uint64))
    order = (sorted_keys & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
    return order, ~run_starts(sorted_keys >> bits, row_ids[order])
