"""A BM25 inverted index with batched query evaluation using block-max WAND (Ding and Suel, 2011).

An entry's score is its BM25 score for the query's distinct terms, normalized by the score for its own terms, so that
one threshold suits long and short entries. All posting lists are split into blocks at the same entry id boundaries,
and each block stores its maximum impact. A query skips blocks whose summed maxima fall below the threshold, and
advances its cursors from pivot to pivot in the rest.

Frequent terms have a block in nearly every entry range, so even summing their maxima would be linear in the index
size. An entry's most common (*light*) terms are therefore initially assumed to match, and their blocks are read only
in ranges where the remaining, selective (*telling*) blocks could still bring the score up to the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from assaylake.arrays import bounded_slices, sizes_to_offsets, is_first, concat_ranges

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8
# Maximum fraction of the threshold that an entry's light terms can contribute. Affects performance only.
LIGHT_SHARE = 0.4

_CURSORS_AT_ONCE = 300_000
# Floating-point rounding depends on summation order, so upper bounds get this much more tolerance than scores.
_EPSILON = 1e-9

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def inverse_document_frequency(holders: np.ndarray, total: int) -> np.ndarray:
    """Return the BM25 IDF of terms that occur in ``holders`` out of ``total`` documents."""
    return np.log1p((total - holders + 0.5) / (holders + 0.5))


class BlockMaxIndex:
    """An inverted index over zero-based entry and term ids, searched with a fixed positive ``threshold``."""

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        threshold: float,
        block: int = BLOCK_ENTRIES,
    ) -> None:
        """Build the index. ``entries`` and ``terms`` have one element per token; ``idf`` has one per term."""
        lengths = np.bincount(entries)
        self._threshold = threshold
        self._entry_count = len(lengths)
        self._range_count = len(lengths) // block + 1
        self._keys, term_freq = np.unique(
            terms * len(lengths) + entries, return_counts=True
        )
        term, self._entry = np.divmod(self._keys, len(lengths))
        weight = (
            idf[term]
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * lengths[self._entry] / mean_length))
        )
        self._impact = weight / np.bincount(self._entry, weight)[self._entry]

        starts = np.flatnonzero(is_first(term) | is_first(self._entry // block))
        self._block_bounds = np.append(starts, len(term))
        self._block_max = np.maximum.reduceat(self._impact, starts)
        self._blocks = pd.Index(
            term[starts] * self._range_count + self._entry[starts] // block
        )
        selective = ~np.logical_and.reduceat(self._is_light(idf[term]), starts)
        self._telling_range, self._telling_max = (
            self._entry[starts[selective]] // block,
            self._block_max[selective],
        )
        self._telling_bounds = np.searchsorted(
            term[starts[selective]], np.arange(len(idf) + 1)
        )

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Matches:
        """Return the query id, entry id and score of every match that reaches the threshold.

        ``queries`` holds the query id of each element of ``terms``, in ascending order. Terms must be unique per query.
        """
        matches = [(queries[:0], queries[:0], np.empty(0))]
        term_counts = np.bincount(queries)
        term_offsets = sizes_to_offsets(term_counts)
        for candidate_lanes in self._hopeful_lanes(queries, terms):
            query = candidate_lanes // self._range_count
            for batch in bounded_slices(term_counts[query], _CURSORS_AT_ONCE):
                lane = np.repeat(candidate_lanes[batch], term_counts[query[batch]])
                query_terms = terms[
                    concat_ranges(term_offsets[query[batch]], term_counts[query[batch]])
                ]
                block = self._blocks.get_indexer(
                    query_terms * self._range_count + lane % self._range_count
                )
                lane, block = lane[block >= 0], block[block >= 0]
                lane_idx = np.cumsum(is_first(lane))
                active = (
                    np.bincount(lane_idx, self._block_max[block])
                    >= self._threshold - 2 * _EPSILON
                )[lane_idx]
                for lanes, entries, scores in self._walk(
                    lane[active], block[active], self._threshold
                ):
                    matches.append((lanes // self._range_count, entries, scores))
        return tuple(map(np.concatenate, zip(*matches)))

    def _is_light(self, idf: np.ndarray) -> np.ndarray:
        """Flag each entry's lowest-IDF postings, up to a cumulative impact of ``LIGHT_SHARE`` of the threshold."""
        order = np.lexsort((idf, self._entry))
        # Each entry's impacts sum to 1, so subtracting the number of preceding entries gives a per-entry running sum.
        cumulative_impact = (
            np.cumsum(self._impact[order]) - np.cumsum(is_first(self._entry[order])) + 1
        )
        return (cumulative_impact < LIGHT_SHARE * self._threshold - 1000 * _EPSILON)[
            np.argsort(order)
        ]

    def _hopeful_lanes(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate lanes: (query, entry range) pairs that could reach the threshold if light terms match."""
        first_block = self._telling_bounds[terms]
        counts = self._telling_bounds[terms + 1] - first_block
        cost = np.bincount(queries, counts).astype(np.int64) + self._range_count
        for batch in bounded_slices(cost, _CURSORS_AT_ONCE):
            span = slice(*np.searchsorted(queries, [batch.start, batch.stop]))
            block = concat_ranges(first_block[span], counts[span])
            lane = (
                np.repeat(
                    (queries[span] - batch.start) * self._range_count, counts[span]
                )
                + self._telling_range[block]
            )
            bound = np.bincount(lane, self._telling_max[block])
            yield np.flatnonzero(
                bound >= (1 - LIGHT_SHARE) * self._threshold
            ) + batch.start * self._range_count

    def _walk(
        self, lane: np.ndarray, block: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Run WAND vectorized across all lanes, with one cursor per block in each lane."""
        cursor = self._block_bounds[block]
        while len(cursor):
            order = np.argsort(lane * self._entry_count + self._entry[cursor])
            lane = lane[order]
            block = block[order]
            cursor = cursor[order]
            is_lane_start = is_first(lane)
            starts = np.flatnonzero(is_lane_start)
            lane_idx = np.cumsum(is_lane_start) - 1

            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            bound = np.cumsum(self._block_max[block])
            bound -= (bound[starts] - self._block_max[block[starts]])[lane_idx]
            entry = self._entry[cursor]
            pivot = np.minimum.reduceat(
                np.where(bound >= threshold - 2 * _EPSILON, entry, self._entry_count),
                starts,
            )
            has_pivot = (pivot < self._entry_count)[lane_idx]
            pivot_gap = pivot[lane_idx] - entry
            lagging = has_pivot & (pivot_gap > 0)
            cursor[lagging] = np.searchsorted(
                self._keys, self._keys[cursor[lagging]] + pivot_gap[lagging]
            )

            block_end = self._block_bounds[block + 1]
            on_pivot = (cursor < block_end) & (
                self._entry.take(cursor, mode="clip") == pivot[lane_idx]
            )
            score = np.bincount(
                lane_idx[on_pivot], self._impact[cursor[on_pivot]], len(starts)
            )
            is_match = score >= threshold - _EPSILON
            yield lane[starts][is_match], pivot[is_match], score[is_match]

            cursor += on_pivot
            active = has_pivot & (cursor < block_end)
            lane = lane[active]
            block = block[active]
            cursor = cursor[active]
