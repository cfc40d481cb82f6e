"""Select the lookup shingles that find every source of the unmatched passages (those not yet covered by a match).

A match is missing at most ``slack`` of a passage's shingles, so it contains at least one of any ``slack + 1``. The
rarest are the passage's *probes*. If no earlier document contains any of them, the passage has no source and can be
pruned without a comparison.

A repetitive passage has few distinct shingles, and they occur many times in each document that contains them. However,
a shingle that it repeats often enough, its *anchor*, is also repeated in every match. Its shingles are therefore keyed
together with the anchor, and are indexed only where they occur near repeats of it. Passages that consist of the same
single shingle, up to the slack, all match each other. They are indexed again under the anchor ``FILLED``, for which
the first occurrence is enough.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from assaylake.arrays import (
    sizes_to_offsets,
    depth,
    distinct,
    is_first,
    list_array,
    concat_ranges,
    mix64,
    struct_array,
)
from assaylake.llm.passage_matching import PassageRules, word_codes, word_counts
from assaylake.llm.texts import Tokens, build_shingles

SHINGLES_SCHEMA = "array<struct<anchor long, shingles array<struct<shingle long, place int, asked boolean>>, starts array<int>>>"
PROBES_SCHEMA = (
    "array<struct<shingle long, place int, holders long, starts array<int>>>"
)
FILLED = 1

_PASSAGES_PER_BATCH = 10_000
# A source passage is indexed under at most this many anchors, since each must cover 1 / _MAX_ANCHORS of it.
_MAX_ANCHORS = 8


def find_shared_shingles(
    blocks: pa.ListArray, windows: pa.ListArray, matched: pa.Array, rules: PassageRules
) -> pa.Array:
    """Return the shingles of each text's passages that are covered by at least ``min_hashes`` shared ``windows``.

    Shingles are grouped under ``anchor`` 0, and again under each anchor repeated near them. ``starts`` holds the start
    positions of the unmatched passages with that anchor, and ``asked`` flags the shingles that may belong to one.
    """
    shingles = build_shingles(
        word_codes(blocks), sizes_to_offsets(word_counts(blocks)), rules.shingle_words
    )
    size = len(shingles.hashes)
    text_ids = shingles.owners

    def count_overlaps(
        intervals: pa.ListArray, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        offsets = shingles.bounds[intervals.value_parent_indices().to_numpy()]
        first, last = (
            (offsets + _flatten_field(intervals, bound))[selection]
            for bound in ("first", "last")
        )
        return depth(first, last + 1, size)

    def mask_passages(starts: np.ndarray) -> np.ndarray:
        return (
            depth(np.flatnonzero(starts), np.flatnonzero(starts) + rules.width, size)
            > 0
        )

    is_unmatched = (
        count_overlaps(windows, _flatten_field(windows, "preceded")) >= rules.min_hashes
    ) & (count_overlaps(matched) == 0)
    is_shared = mask_passages(count_overlaps(windows) >= rules.min_hashes)
    positions = (np.arange(size) - shingles.bounds[text_ids]).astype(np.int32)
    find_repeats = _make_repeat_finder(shingles, rules.width)
    min_repeats = max(2, -(-rules.width // _MAX_ANCHORS))
    anchor_by_start = np.zeros(size, np.uint64)
    is_filled = np.zeros(size, bool)
    np.maximum.at(anchor_by_start, *find_repeats(min_repeats + rules.slack, 1))
    is_filled[find_repeats(rules.width - rules.slack, 1)[0]] = True
    starts, filled_starts = np.flatnonzero(is_unmatched), np.flatnonzero(
        is_unmatched & is_filled
    )
    start_anchors = np.r_[
        anchor_by_start[starts], np.full(len(filled_starts), FILLED, np.uint64)
    ]
    starts = np.r_[starts, filled_starts]

    (nearby_idx, nearby_anchors), (filled_idx, dominant_hashes) = (
        find_repeats(n, rules.width) for n in (min_repeats, rules.width - rules.slack)
    )
    nearby_idx, nearby_anchors = (
        nearby_idx[is_shared[nearby_idx]],
        nearby_anchors[is_shared[nearby_idx]],
    )
    filled_idx = filled_idx[
        is_shared[filled_idx] & (shingles.hashes[filled_idx] == dominant_hashes)
    ]
    shingle_idx = np.r_[np.flatnonzero(is_shared), nearby_idx, filled_idx]
    anchors = np.r_[
        np.zeros(is_shared.sum(), np.uint64),
        nearby_anchors,
        np.full(len(filled_idx), FILLED, np.uint64),
    ]
    is_queried = np.r_[
        mask_passages(is_unmatched & (anchor_by_start == 0))[is_shared],
        mask_passages(is_unmatched)[np.r_[nearby_idx, filled_idx]],
    ]
    keys = (shingles.hashes[shingle_idx] ^ mix64(anchors)).view(np.int64)

    unique_anchors = distinct(anchors)
    group_keys = text_ids[shingle_idx] << 32 | np.searchsorted(unique_anchors, anchors)
    groups = distinct(group_keys)

    def collect_by_group(
        group_keys: np.ndarray, values: np.ndarray | pa.Array
    ) -> pa.ListArray:
        order = np.argsort(group_keys, kind="stable")
        return list_array(
            np.searchsorted(groups, group_keys[order]), len(groups), values.take(order)
        )

    anchor_groups = struct_array(
        anchor=unique_anchors[groups & 0xFFFFFFFF].view(np.int64),
        shingles=collect_by_group(
            group_keys,
            struct_array(shingle=keys, place=positions[shingle_idx], asked=is_queried),
        ),
        starts=collect_by_group(
            text_ids[starts] << 32 | np.searchsorted(unique_anchors, start_anchors),
            positions[starts],
        ),
    )
    return list_array(groups >> 32, len(blocks), anchor_groups)


def select_probes(
    seen_shingles: pa.ListArray, starts: pa.ListArray, rules: PassageRules
) -> pa.ListArray:
    """Select each text's probes, with the ``starts`` they cover, from its ordered shingles seen in earlier texts."""
    text_ids = seen_shingles.value_parent_indices().to_numpy()
    offsets = np.arange(rules.width)
    positions, hashes, frequencies = (
        _flatten_field(seen_shingles, name) for name in ("place", "shingle", "holders")
    )
    flat_starts = starts.flatten().to_numpy()
    start_keys = starts.value_parent_indices().to_numpy() << 32 | flat_starts
    low, high = np.searchsorted(
        text_ids << 32 | positions, [start_keys, start_keys + rules.width]
    )
    # Shingles absent from all earlier texts count as the rarest probes, but yield no candidates.
    num_probes = rules.slack + 1 - (rules.width - (high - low))
    candidate_idx = np.flatnonzero(num_probes > 0)
    pairs = [np.empty(0, np.int64)]
    for batch in np.split(
        candidate_idx,
        range(_PASSAGES_PER_BATCH, len(candidate_idx), _PASSAGES_PER_BATCH),
    ):
        shingle_idx = low[batch, None] + offsets
        counts = np.where(
            shingle_idx < high[batch, None],
            frequencies.take(shingle_idx, mode="clip"),
            np.inf,
        )
        rarest_idx = low[batch, None] + np.argsort(counts, axis=1, kind="stable")
        pairs.append(
            (rarest_idx << 32 | flat_starts[batch, None])[
                offsets < num_probes[batch, None]
            ]
        )
    pairs = np.sort(np.concatenate(pairs))
    selected, probe_ids = np.unique(pairs >> 32, return_inverse=True)
    probe_starts = list_array(probe_ids, len(selected), pairs.astype(np.int32))
    probes = struct_array(
        shingle=hashes[selected],
        place=positions[selected],
        holders=frequencies[selected],
        starts=probe_starts,
    )
    return list_array(text_ids[selected], len(seen_shingles), probes)


def _make_repeat_finder(
    shingles: Tokens, width: int
) -> Callable[[int, int], tuple[np.ndarray, np.ndarray]]:
    """Build a function that finds the passages in which a shingle occurs at least ``min_count`` times.

    The function returns the first ``length`` positions of those passages, and the repeated shingle's hash for each.
    """
    order = np.argsort(shingles.hashes, kind="stable")
    text_ids = shingles.owners
    sorted_hashes = shingles.hashes[order]

    def find_repeats(min_count: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        repeat_idx = np.flatnonzero(
            sorted_hashes[min_count - 1 :]
            == sorted_hashes[: max(len(order) - min_count + 1, 0)]
        )
        first = order[repeat_idx]
        last = order[repeat_idx + min_count - 1]
        same_passage = (last - first < width) & (text_ids[first] == text_ids[last])
        first = first[same_passage]
        last = last[same_passage]
        hashes = sorted_hashes[repeat_idx[same_passage]]
        begin = np.maximum(last - width + 1, shingles.bounds[text_ids[first]])
        end = np.minimum(first + length, shingles.bounds[text_ids[first] + 1])
        begin = np.where(is_first(hashes), begin, np.maximum(begin, np.roll(end, 1)))
        return concat_ranges(begin, end - begin), np.repeat(hashes, end - begin)

    return find_repeats


def _flatten_field(lists: pa.ListArray, name: str) -> np.ndarray:
    return lists.flatten().field(name).to_numpy(zero_copy_only=False)
