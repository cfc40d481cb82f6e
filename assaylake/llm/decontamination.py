"""Detect training documents that are contaminated with benchmark items.

The items are loaded into a BM25 index, which is queried with every passage of every document. Each candidate item is
then verified by measuring how much of its question and answer appears in the document, in runs of at least
``SHINGLE_WORDS`` words, and by checking for long matching spans. Case, punctuation and whitespace are ignored. The
index is broadcast, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    explode,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from assaylake.arrays import (
    bounded_slices,
    sizes_to_offsets,
    count_true,
    depth,
    distinct,
    list_array,
    parent_indices,
    concat_ranges,
    mix64,
    struct_array,
)
from assaylake.llm.bm25 import BlockMaxIndex, inverse_document_frequency
from assaylake.llm.texts import Characters, Tokens, map_texts, build_shingles
from assaylake.runtime import materialize

SHINGLE_WORDS = 5

_LEAKS_SCHEMA = "array<struct<item_id long, score double, overlap double, question_overlap double, answer_overlap double>>"
_VERIFY_BATCH_WORDS = 500_000


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item is a candidate if a passage reaches ``min_score`` of the item's BM25 score against itself. A candidate is a
    leak if ``min_overlap`` of its words match, or the same fraction of a question or answer that has at least
    ``min_part_words`` words. Passages start every ``stride`` words and are twice that long, and items are indexed in
    chunks of at most ``stride`` words, so every quoted chunk is fully contained in some passage.

    Regardless of its length, an item is also a leak if ``min_overlap`` of any ``stride``-word window matches, or if
    ``min_run_words`` consecutive words do. Items are also indexed in chunks of half that run length, so every such run
    contains a complete chunk.

    Each index holds about ``index_words`` words, which bounds the broadcast size. A larger benchmark is sharded into
    several indexes with shared term weights. Each shard takes one pass over the documents, and the result is the same.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    min_part_words: int = 13
    stride: int = 64
    index_words: int = 1_000_000
    min_run_words: int = 26


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` (the first line) and ``answer`` (the rest), keeping ``item_id``."""
    parts = split("text", "\n", 2)
    return benchmark.select(
        "item_id", get(parts, 0).alias("question"), get(parts, 1).alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, the benchmark items it contains, sorted by ``item_id``.

    Each leak has the best passage's ``score`` and the fractions of words matched: ``overlap``, ``question_overlap``
    and ``answer_overlap`` (0 for a part with no words). Items shorter than ``SHINGLE_WORDS`` words could match by
    chance and are never reported; duplicate items count once. Null text is treated as empty in both tables. Every row
    is searched in full and independently, including duplicates and rows with a null id. Other columns are ignored.
    Either table may be empty.
    """
    return _with_leaks(docs.select("doc_id", "text"), items, rules).select(
        "doc_id", "leaks"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leaks, with all columns unchanged."""
    leaks_df = _with_leaks(docs.select(struct("*").alias("row"), "text"), items, rules)
    return leaks_df.where(size("leaks") == 0).select("row.*")


def _with_leaks(df: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    """Add a ``leaks`` column, materializing between shards so that no task or plan holds more than one index."""
    df = df.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    for shard_id, index in enumerate(_build_index_shards(items, rules)):
        df = materialize(df) if shard_id else df
        df = df.withColumn(
            "leaks", sort_array(concat("leaks", map_texts(index.leaks, _LEAKS_SCHEMA)))
        )
    return df


def _build_index_shards(items: DataFrame, rules: LeakRules) -> Iterator["_ItemIndex"]:
    question, answer = (
        map_texts(_word_hashes, "array<long>", column)
        for column in ("question", "answer")
    )
    tokenized = items.select(
        "item_id",
        size(question).alias("asked"),
        concat(question, answer).alias("words"),
    )
    tokenized = materialize(tokenized.distinct()).where(size("words") >= SHINGLE_WORDS)
    count, total_words = tokenized.agg(F.count("*"), F.sum(size("words"))).first()
    if not count:
        return

    term = explode(array_distinct("words")).alias("term")
    doc_freqs = materialize(tokenized.select(term).groupBy("term").count())
    num_shards = math.ceil(total_words / rules.index_words)
    for shard_id in range(num_shards):
        shard = tokenized.where(
            pmod(xxhash64("item_id", "words"), lit(num_shards)) == shard_id
        )
        if shard_items := shard.toArrow():
            terms = doc_freqs.join(shard.select(term).distinct(), "term").toArrow()
            yield _ItemIndex(shard_items, terms, count, total_words / count, rules)


def _word_hashes(texts: pa.Array) -> pa.ListArray:
    words = Characters(texts).words()
    return list_array(words.owners, len(texts), words.hashes.view(np.int64))


class _ItemIndex:
    """An index over one shard of benchmark items, used to retrieve and verify candidates."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        count: int,
        mean_length: float,
        rules: LeakRules,
    ) -> None:
        words = items["words"].combine_chunks()
        hashes = words.flatten().to_numpy().view(np.uint64)
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        self._length = words.value_lengths().to_numpy()
        self._asked = items["asked"].to_numpy()
        self._shingles = build_shingles(
            hashes, sizes_to_offsets(self._length), SHINGLE_WORDS
        )
        self._runs = build_shingles(
            hashes, sizes_to_offsets(self._length), rules.min_run_words
        )
        self._terms = pd.Index(terms["term"].to_numpy().view(np.uint64))

        self._entry_item, starts, sizes = self._entries()
        idf = inverse_document_frequency(terms["count"].to_numpy(), count)
        entry_terms = self._terms.get_indexer(hashes)[concat_ranges(starts, sizes)]
        self._index = BlockMaxIndex(
            parent_indices(sizes),
            entry_terms,
            idf,
            min(mean_length, rules.stride),
            rules.min_score,
        )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the verified leaks for each text."""
        words = Characters(texts).words()
        text_idx, item_idx, score = self._retrieve(words)
        question_hits, answer_hits, window_hits, run_hits = self._words_found(
            words, text_idx, item_idx
        )
        q_len = self._asked[item_idx]
        a_len = self._length[item_idx] - self._asked[item_idx]
        rules = self._rules
        overlap = (question_hits + answer_hits) / self._length[item_idx]
        q_overlap = question_hits / np.maximum(q_len, 1)
        a_overlap = answer_hits / np.maximum(a_len, 1)
        part_overlap = np.maximum(
            q_overlap * (q_len >= rules.min_part_words),
            a_overlap * (a_len >= rules.min_part_words),
        )
        is_leak = (
            np.maximum.reduce([overlap, part_overlap, window_hits / rules.stride])
            >= rules.min_overlap
        ) | (run_hits > 0)
        candidates = struct_array(
            item_id=self._ids.take(item_idx),
            score=score,
            overlap=overlap,
            question_overlap=q_overlap,
            answer_overlap=a_overlap,
        )
        return list_array(text_idx[is_leak], len(texts), candidates.filter(is_leak))

    def _entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, start offset and word count of each index entry.

        Entries are evenly sized chunks of every item, long question and long answer.
        """
        offsets = sizes_to_offsets(self._length)[:-1]
        length = self._length
        q_len = self._asked
        starts, sizes = np.stack([offsets, offsets, offsets + q_len]), np.stack(
            [length, q_len, length - q_len]
        )
        should_index = (sizes >= self._rules.min_part_words) & (sizes < length)
        should_index[0] = True
        item_idx, span_type = np.nonzero(should_index.T)
        starts, sizes = starts[span_type, item_idx], sizes[span_type, item_idx]

        long_idx = np.flatnonzero(length >= self._rules.min_run_words)
        half_run = min((self._rules.min_run_words + 1) // 2, self._rules.stride)
        chunk_counts = np.append(
            -(-sizes // self._rules.stride), -(-length[long_idx] // half_run)
        )
        item_idx, starts, sizes = (
            np.append(item_idx, long_idx),
            np.append(starts, offsets[long_idx]),
            np.append(sizes, length[long_idx]),
        )
        span_idx = parent_indices(chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        begin, end = (
            sizes[span_idx] * boundary // chunk_counts[span_idx]
            for boundary in (chunk_idx, chunk_idx + 1)
        )
        return item_idx[span_idx], starts[span_idx] + begin, end - begin

    def _retrieve(self, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted candidate (text, item) pairs and the best passage score for each."""
        stride = self._rules.stride
        passage_counts = np.maximum(-(-words.counts // stride) - 1, 1)
        term_idx = self._terms.get_indexer(words.hashes)
        in_vocab = np.flatnonzero(term_idx >= 0)
        text_idx = words.owners[in_vocab]
        stride_idx = (in_vocab - words.bounds[text_idx]) // stride
        offsets = sizes_to_offsets(passage_counts)[text_idx]
        word_passages = offsets + np.stack(
            [
                np.maximum(stride_idx - 1, 0),
                np.minimum(stride_idx, passage_counts[text_idx] - 1),
            ]
        )
        query_keys = distinct((word_passages << 32 | term_idx[in_vocab]).ravel())
        passage, entry, score = self._index.search(
            query_keys >> 32, query_keys & 0xFFFFFFFF
        )

        pairs, pair_idx = np.unique(
            parent_indices(passage_counts)[passage] << 32 | self._entry_item[entry],
            return_inverse=True,
        )
        best_scores = np.zeros(len(pairs))
        np.maximum.at(best_scores, pair_idx, score)
        return pairs >> 32, pairs & 0xFFFFFFFF, best_scores.round(9)

    def _words_found(
        self, words: Tokens, text_idx: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        """For each (text, item) pair, count the item words covered by shared shingles, and the shared long runs.

        Words are counted in the question, in the answer, and in the ``stride``-word window with the most matches.
        """
        candidates = distinct(text_idx)
        rules = self._rules
        counts = words.counts[candidates]
        hashes = words.hashes[concat_ranges(words.bounds[candidates], counts)]
        salts = mix64(candidates.astype(np.uint64))
        text_ngrams = (
            build_shingles(hashes, sizes_to_offsets(counts), width)
            for width in (SHINGLE_WORDS, rules.min_run_words)
        )
        text_shingles, text_runs = (
            pd.Index(distinct(ngrams.hashes ^ salts[ngrams.owners]))
            for ngrams in text_ngrams
        )

        def match_ngrams(
            item_ngrams: Tokens, keys: pd.Index, batch: slice
        ) -> tuple[np.ndarray, np.ndarray]:
            sizes = item_ngrams.counts[item_idx[batch]]
            item_hashes = item_ngrams.hashes[
                concat_ranges(item_ngrams.bounds[item_idx[batch]], sizes)
            ]
            return (
                keys.get_indexer(
                    item_hashes
                    ^ np.repeat(mix64(text_idx[batch].astype(np.uint64)), sizes)
                )
                >= 0,
                sizes,
            )

        hits = np.zeros((len(item_idx), 4), np.int64)
        for batch in bounded_slices(self._length[item_idx], _VERIFY_BATCH_WORDS):
            lengths = self._length[item_idx[batch]]
            bounds, (is_shared, sizes) = sizes_to_offsets(lengths), match_ngrams(
                self._shingles, text_shingles, batch
            )
            starts = concat_ranges(bounds[:-1], sizes)[is_shared]
            covered = depth(starts, starts + SHINGLE_WORDS, bounds[-1]) > 0
            qa_lengths = np.column_stack(
                [self._asked[item_idx[batch]], lengths - self._asked[item_idx[batch]]]
            )
            hits[batch, :2] = count_true(
                covered, sizes_to_offsets(qa_lengths.ravel())
            ).reshape(-1, 2)

            prefix_sums = sizes_to_offsets(covered)
            ends = np.minimum(
                np.arange(bounds[-1]) + rules.stride, np.repeat(bounds[1:], lengths)
            )
            hits[batch, 2] = np.maximum.reduceat(
                prefix_sums[ends] - prefix_sums[:-1], bounds[:-1]
            )
            is_shared, sizes = match_ngrams(self._runs, text_runs, batch)
            hits[batch, 3] = count_true(is_shared, sizes_to_offsets(sizes))
        return hits.T
