"""Per-task routines for substring deduplication: compute MinHash windows and verify candidate spans."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylake.arrays import (
    SpanHasher,
    bounded_slices,
    sizes_to_offsets,
    depth,
    is_first,
    list_array,
    parent_indices,
    concat_ranges,
    mix64,
    struct_array,
)
from assaylake.llm.compact_windows import compact_windows
from assaylake.llm.texts import Characters, Tokens, iter_text_chunks, build_shingles

# Number of words in each of the left and right contexts of a window's min-hash shingle.
CONTEXT_WORDS = 16
# Fetch texts for verification in blocks, to avoid sending a long text in full for each of its candidates.
BLOCK_WORDS = 256
CODE_BYTES = 4

WINDOWS_SCHEMA = (
    "array<struct<min_hash long, contexts long, at long, frames array<int>>>"
)
MATCHES_SCHEMA = "array<struct<start long, end long, source_start long, source_end long, similarity double, first long, last long>>"

_VERIFY_BATCH_WORDS = 200_000


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for near-duplicate passage matching.

    Two passages of ``min_words`` words match if their shingles have a Jaccard similarity of at least
    ``min_similarity``. They are candidates if at least ``min_hashes`` of their ``hashes`` min-hashes agree; identical
    passages agree on all. With the defaults, candidate recall is 97% for an isolated passage of the minimum length and
    similarity, and higher for longer passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.width < 1 << 16
            and 0 < self.min_hashes <= self.hashes
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"These rules can match nothing: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """The maximum number of words that can differ at the ends of a matching passage."""
        width = self.width
        return max(
            n_diff
            for n_diff in range(width)
            if (width - n_diff) / (width + n_diff) >= self.min_similarity
        )


def windows(texts: pa.Array, rules: PassageRules) -> pa.ListArray:
    """Compute the compact windows of each text for every hash function.

    ``contexts`` packs the 32-bit hashes of the left and right contexts. ``at`` packs the position of the window's
    min-hash shingle with the distances back to the starts of its first and last passages. ``frames`` is populated
    only for the first hash function.
    """
    words = Characters(texts).words()
    shingles = words.shingles(rules.shingle_words)
    hasher = SpanHasher(words.hashes)
    text_indices = []
    results = []
    for hash_idx, seed in enumerate(
        mix64(np.arange(1, rules.hashes + 1, dtype=np.uint64))
    ):
        hashes = mix64(shingles.hashes ^ seed)
        text_idx, start, center, end = compact_windows(
            hashes, shingles.bounds, rules.width
        )
        center_start = shingles.starts[center]
        center_end = shingles.ends[center]
        left_hash = hasher(
            np.maximum(center_start - CONTEXT_WORDS, words.bounds[text_idx]),
            center_start,
        )
        right_hash = hasher(
            center_end,
            np.minimum(center_end + CONTEXT_WORDS, words.bounds[text_idx + 1]),
        )
        first_dist = np.minimum(center - start, rules.width - 1)
        last_dist = np.maximum(center + rules.width - end, 0)
        nulls = pa.nulls(len(text_idx), pa.list_(pa.int32()))
        text_indices.append(text_idx)
        results.append(
            struct_array(
                min_hash=hashes[center].view(np.int64),
                contexts=(left_hash << 32 | right_hash >> 32).view(np.int64),
                at=(center - shingles.bounds[text_idx]) << 32
                | first_dist << 16
                | last_dist,
                frames=(
                    nulls
                    if hash_idx
                    else _compute_frame_hashes(
                        hasher, center_start, first_dist, last_dist, rules
                    )
                ),
            )
        )
    text_idx = np.concatenate(text_indices)
    order = np.argsort(text_idx, kind="stable")
    return list_array(
        text_idx[order], len(texts), pa.concat_arrays(results).take(order)
    )


def code_blocks(texts: pa.Array) -> pa.ListArray:
    """Encode each text as blocks of word codes (32-bit word hashes)."""
    words = Characters(texts).words()
    block_counts = -(-words.counts // BLOCK_WORDS)
    text_idx = parent_indices(block_counts)
    starts = (
        words.bounds[text_idx]
        + concat_ranges(np.zeros_like(block_counts), block_counts) * BLOCK_WORDS
    )
    offsets = (np.append(starts, words.bounds[-1]) * CODE_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.hashes.astype("<u4"))]
    return list_array(
        text_idx, len(texts), pa.Array.from_buffers(pa.binary(), len(text_idx), buffers)
    )


def match_passages(
    target: pa.ListArray, source: pa.ListArray, shift: pa.Array, rules: PassageRules
) -> pa.Array:
    """Compare each passage of each target span with the aligned source passage, and merge the matches.

    Both sides are lists of word-code chunks. The source starts ``shift`` words into the target and may end early.
    ``first`` and ``last`` are the start positions of the first and last passages in a merged match.
    """
    slices = bounded_slices(word_counts(target), _VERIFY_BATCH_WORDS)
    return pa.concat_arrays(
        [
            _match_passage_batch(target[s], source[s], shift[s].to_numpy(), rules)
            for s in slices
        ]
    )


def without_words(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove the word ranges in ``cuts`` from each text. Each range has a start and an exclusive end."""
    results = []
    for chunk in iter_text_chunks(texts):
        chunk_cuts, chars = cuts[len(results) :][: len(chunk)], Characters(chunk)
        words, text_idx = chars.words(), chunk_cuts.value_parent_indices().to_numpy()
        word_starts, text_end = (
            np.append(words.starts, len(chars.points)),
            chars.bounds[text_idx + 1] - 1,
        )
        start, end = (
            np.minimum(
                word_starts.take(
                    words.bounds[text_idx] + boundary.to_numpy(), mode="clip"
                ),
                text_end,
            )
            for boundary in chunk_cuts.flatten().flatten()
        )
        keep_mask = depth(start, end, len(chars.points)) == 0
        joined, bounds = (
            chars.points[keep_mask].tobytes().decode("utf-32-le"),
            sizes_to_offsets(keep_mask)[chars.bounds],
        )
        results += [
            joined[offset : next_offset - 1]
            for offset, next_offset in zip(bounds, bounds[1:])
        ]
    return pa.array(results, pa.string())


def _compute_frame_hashes(
    hasher: SpanHasher,
    center_start: np.ndarray,
    first_dist: np.ndarray,
    last_dist: np.ndarray,
    rules: PassageRules,
) -> pa.ListArray:
    """Hash each window's frames: word spans that, if shared by another text, imply the enclosing passages match.

    Frames are ``rules.slack`` words shorter than a passage and start at a fixed stride from the min-hash shingle, so
    every passage contains one and identical passages contain the same one. The final frame covers the whole window.
    """
    stride = rules.slack + 1
    frame_counts = first_dist // stride - last_dist // stride + 2
    window_idx = parent_indices(frame_counts)
    final_idx = sizes_to_offsets(frame_counts)[1:] - 1
    starts = center_start[window_idx] - stride * concat_ranges(
        last_dist // stride, frame_counts
    )
    ends = starts + rules.min_words - rules.slack
    starts[final_idx], ends[final_idx] = (
        center_start - first_dist,
        center_start - last_dist + rules.min_words,
    )
    hashes = hasher(starts, ends) + (center_start[window_idx] - starts).astype(
        np.uint64
    )
    return list_array(window_idx, len(frame_counts), hashes.astype(np.int32))


def _match_passage_batch(
    target: pa.ListArray, source: pa.ListArray, shift: np.ndarray, rules: PassageRules
) -> pa.ListArray:
    bounds = sizes_to_offsets(word_counts(target))
    aligned = np.zeros(bounds[-1], "<u4")
    aligned[concat_ranges(bounds[:-1] + shift, word_counts(source))] = word_codes(
        source
    )
    target, source = (
        build_shingles(codes, bounds, rules.shingle_words)
        for codes in (word_codes(target), aligned)
    )

    tgt_idx, src_idx = _pair_equal_shingles(target, source)
    # A pair counts towards the intersection size of every passage that contains both of its shingles.
    last = np.minimum(tgt_idx, src_idx)
    first = np.maximum(np.maximum(tgt_idx, src_idx) - rules.width + 1, 0)
    is_near = first <= last
    n_shingles = len(target.hashes)
    parents = target.owners
    intersection = depth(first[is_near], last[is_near] + 1, n_shingles)
    similarity = intersection / (2 * rules.width - intersection)
    in_bounds = np.arange(n_shingles) + rules.width <= target.bounds[parents + 1]
    starts = np.flatnonzero(in_bounds & (similarity >= rules.min_similarity))

    is_new = is_first(parents[starts]) | (np.diff(starts, prepend=0) > rules.min_words)
    match_id = np.cumsum(is_new) - 1
    text_idx = parents[starts[is_new]]
    tgt_idx = tgt_idx[is_near]
    src_idx = src_idx[is_near]
    first_pair = np.searchsorted(tgt_idx, starts[is_new])
    last_pair = np.searchsorted(tgt_idx, starts[np.roll(is_new, -1)] + rules.width) - 1
    matches = struct_array(
        start=tgt_idx[first_pair] - target.bounds[text_idx],
        end=tgt_idx[last_pair] - target.bounds[text_idx] + rules.shingle_words,
        source_start=src_idx[first_pair] - target.bounds[text_idx],
        source_end=src_idx[last_pair] - target.bounds[text_idx] + rules.shingle_words,
        similarity=np.bincount(match_id, similarity[starts]) / np.bincount(match_id),
        first=starts[is_new] - target.bounds[text_idx],
        last=starts[np.roll(is_new, -1)] - target.bounds[text_idx],
    )
    return list_array(text_idx, len(shift), matches)


def word_counts(spans: pa.ListArray) -> np.ndarray:
    """Count the words in each span, given as a list of word-code chunks."""
    word_offsets = sizes_to_offsets(
        pc.binary_length(spans.flatten()).to_numpy() // CODE_BYTES
    )
    return np.diff(word_offsets[sizes_to_offsets(spans.value_lengths().to_numpy())])


def word_codes(spans: pa.ListArray) -> np.ndarray:
    """Concatenate the word codes of all spans into a flat array."""
    return np.frombuffer(b"".join(spans.flatten().to_pylist()), "<u4")


def _pair_equal_shingles(
    target: Tokens, source: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Pair equal shingles one-to-one: first those at the same position, then the rest in order of occurrence."""
    paired_idx = np.where(
        target.hashes == source.hashes, np.arange(len(target.hashes)), -1
    )
    unmatched = np.flatnonzero(paired_idx < 0)
    salt = mix64(target.owners[unmatched].astype(np.uint64))
    unique_keys = [
        _add_occurrence_index(side.hashes[unmatched] ^ salt)
        for side in (target, source)
    ]
    _, tgt_idx, src_idx = np.intersect1d(
        *unique_keys, assume_unique=True, return_indices=True
    )
    paired_idx[unmatched[tgt_idx]] = unmatched[src_idx]
    return np.flatnonzero(paired_idx >= 0), paired_idx[paired_idx >= 0]


def _add_occurrence_index(keys: np.ndarray) -> np.ndarray:
    """Make duplicate hashes unique by adding each one's zero-based occurrence index."""
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys), dtype=np.uint64)
    unique_keys = keys.copy()
    unique_keys[order] += positions - np.maximum.accumulate(
        positions * is_first(keys[order])
    )
    return unique_keys
