"""Candidate segment generation and span-level feature extraction for PII detection."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from assaylake.arrays import (
    SpanHasher,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from assaylake.llm.pii_patterns import LUHN_DOUBLED
from assaylake.llm.pii_words import WORD_LISTS
from assaylake.llm.texts import (
    ALPHANUMERIC,
    DIGIT,
    LOWER,
    NEWLINE,
    PUNCTUATION,
    Characters,
)

MAX_TOKENS = 16
MAX_PLAIN_WORDS = 2

_SEGMENTS_PER_BATCH = 50_000
_LENGTH_BIN_EDGES = np.array(
    [2, 3, 4, 6, 8, 10, 12, 14, 16, 18, 20, 21, 24, 32, 33, 40, 41, 64]
)

_GAZETTEER_WORDS = Characters(pa.array(WORD_LISTS.values())).words()
_DICTIONARY = pd.Index(_GAZETTEER_WORDS.hashes)
_LIST_NUMBERS = np.append(_GAZETTEER_WORDS.owners + 1, 0)


class Segments:
    """The tokens (words, single punctuation marks and newlines) and candidate segments of a batch of texts.

    A word is *plain* if it is lowercase, has no digits, is not joined to another word by punctuation, and does not
    follow ``:`` or ``=``. A candidate lies within one line, has at most ``MAX_TOKENS`` tokens and ``MAX_PLAIN_WORDS``
    plain words, and starts and ends with a non-plain word; it may also start with a number's leading ``+`` or ``(``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.characters = characters = Characters(texts)
        self.tokens = tokens = characters.words(marks=PUNCTUATION | NEWLINE)
        classes = (
            np.bitwise_or.reduceat(characters.classes, tokens.starts) & ALPHANUMERIC
        )
        first_char = characters.points[tokens.starts]
        first_class = characters.classes[tokens.starts]
        is_word = classes != 0
        is_break = first_class & NEWLINE != 0
        is_adjacent = (
            (tokens.starts == np.roll(tokens.ends, 1))
            & ~is_break
            & ~np.roll(is_break, 1)
        )

        is_infix = (
            ~is_word
            & is_adjacent
            & np.roll(is_word, 1)
            & np.roll(is_adjacent & is_word, -1)
        )
        is_kv_separator = (first_char == ord(":")) | (first_char == ord("="))
        self._notable = is_word & (
            (classes != LOWER)
            | np.roll(is_infix | is_kv_separator, 1)
            | np.roll(is_infix, -1)
        )
        is_number_prefix = (
            (first_char == ord("+")) | (first_char == ord("("))
        ) & np.roll(is_adjacent & (classes == DIGIT), -1)
        self._opens, self._plain, self._is_break = (
            self._notable | is_number_prefix,
            is_word & ~self._notable,
            is_break,
        )

        # Coarse shape: character classes for words, code point for punctuation. Fine shape adds length for numbers.
        self._rough = np.where(
            is_word, classes + 8 * (first_class & ALPHANUMERIC), first_char + 64
        ).astype(np.uint64)
        lengths = np.minimum(tokens.ends - tokens.starts, 65) * (classes & DIGIT != 0)
        self._fine = self._rough << 8 | lengths.astype(np.uint64)
        self._glued = is_adjacent.astype(np.uint64)
        self._rough_shape = SpanHasher(2 * self._rough + self._glued)
        self._fine_shape = SpanHasher(2 * self._fine + self._glued)

        # Every text ends in a newline, so a token's context never comes from another text.
        context_indices = np.flatnonzero(is_word | is_break)
        self._cue_before = context_indices[
            sizes_to_offsets(is_word | is_break)[:-1] - 1
        ]
        self._at_signs = sizes_to_offsets(first_char == ord("@"))
        self._spaces = sizes_to_offsets(~is_adjacent)

        digit_positions = np.flatnonzero(characters.points - ord("0") < 10)
        digits = characters.points[digit_positions].astype(np.int64) - ord("0")
        self._digits_before = np.searchsorted(digit_positions, tokens.starts)
        is_odd = np.arange(len(digits)) % 2 == 1
        doubled = np.take(LUHN_DOUBLED, digits)
        self._luhn_sums = np.stack(
            [
                sizes_to_offsets(np.where(double_mask, doubled, digits))
                for double_mask in (~is_odd, is_odd)
            ]
        )

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidates' first and exclusive end token indices in bounded batches, ordered by start."""
        start_tokens = np.flatnonzero(self._opens)
        last_tokens = np.flatnonzero(self._notable)
        plain_indices = np.append(np.flatnonzero(self._plain), len(self._plain))
        plain_limit = plain_indices.take(
            sizes_to_offsets(self._plain)[start_tokens] + MAX_PLAIN_WORDS, mode="clip"
        )
        line_end = np.flatnonzero(self._is_break)[
            sizes_to_offsets(self._is_break)[start_tokens]
        ]
        last_offsets = sizes_to_offsets(self._notable)
        counts = (
            last_offsets[
                np.minimum.reduce([start_tokens + MAX_TOKENS, plain_limit, line_end])
            ]
            - last_offsets[start_tokens]
        )
        for chunk in bounded_slices(counts, _SEGMENTS_PER_BATCH):
            yield np.repeat(start_tokens[chunk], counts[chunk]), last_tokens[
                concat_ranges(last_offsets[start_tokens[chunk]], counts[chunk])
            ] + 1

    def features(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return 64-bit feature hashes, with one row per feature template and one column per segment."""
        token_hashes = self.tokens.hashes
        coarse = self._rough
        fine = self._fine
        is_adjacent = self._glued
        last = end - 1
        char_start = self.tokens.starts[first]
        char_end = self.tokens.ends[last]
        code_points = self.characters.points
        prev_word = self._cue_before[first]
        second_prev_word = np.where(
            self._is_break[prev_word], prev_word, self._cue_before[prev_word]
        )
        digit_start = self._digits_before[first]
        digit_end = self._digits_before[end]
        n_digits = np.minimum(digit_end - digit_start, 24)
        passes_luhn = (
            self._luhn_sums[digit_end % 2, digit_end]
            - self._luhn_sums[digit_end % 2, digit_start]
        ) % 10 == 0
        first_gazetteer, last_gazetteer = (
            _LIST_NUMBERS[_DICTIONARY.get_indexer(token_hashes[boundary])]
            for boundary in (first, last)
        )
        length_bin = np.searchsorted(_LENGTH_BIN_EDGES, char_end - char_start, "right")
        n_spaces = self._spaces[end] - self._spaces[first + 1]
        n_at_signs = self._at_signs[end] - self._at_signs[first]
        shape = self._rough_shape(first + 1, end) + coarse[first]
        left_context = 2 * coarse[first - 1] + is_adjacent[first]
        right_context = 2 * coarse[end] + is_adjacent[end]
        features = [
            (end - first, n_spaces),
            (shape,),
            (self._fine_shape(first + 1, end), fine[first]),
            (shape, length_bin),
            (n_digits, passes_luhn),
            (shape, passes_luhn & (n_digits >= 12)),
            (n_digits, code_points[char_start] * (n_digits > 0)),
            (n_at_signs, n_spaces > 0),
            (token_hashes[first],),
            (token_hashes[last],),
            (first_gazetteer, shape),
            (last_gazetteer, shape),
            (first_gazetteer, last_gazetteer, end - first),
            (token_hashes[np.minimum(first + 1, last)], end - first > 2),
            (fine[first], fine[last]),
            (code_points[char_start], code_points[char_start + 1], length_bin),
            (left_context, is_adjacent[first] * is_adjacent[first - 1]),
            (right_context, is_adjacent[end] * is_adjacent.take(end + 1, mode="clip")),
            (left_context, right_context, coarse[first], coarse[last]),
            (token_hashes[prev_word],),
            (token_hashes[prev_word], coarse[first], coarse[last]),
            (token_hashes[second_prev_word], n_digits > 0),
            (token_hashes[second_prev_word], token_hashes[prev_word]),
        ]
        return np.stack(
            [
                _hash_feature(template_id, components)
                for template_id, components in enumerate(features, 1)
            ]
        )


def _hash_feature(template_id: int, components: tuple[np.ndarray, ...]) -> np.ndarray:
    feature_hash = mix64(np.array([template_id], np.uint64))
    for component in components:
        feature_hash = mix64(feature_hash + component.astype(np.uint64))
    return feature_hash
