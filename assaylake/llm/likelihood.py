"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the same corpus.

Tokens are case-insensitive words and punctuation marks. The network predicts frequent tokens individually and rare
tokens by class (hash bucket). Within a class, a rare token's probability is proportional to its corpus count. These
counts grow with the corpus, so they stay in a DataFrame and are joined to each document's rare tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from assaylake.arrays import list_array, struct_array
from assaylake.llm.texts import (
    PUNCTUATION,
    Characters,
    Tokens,
    expand_struct,
    map_texts,
    iter_text_chunks,
    sanitize_text,
)
from assaylake.llm.window_network import AdaGradTrainer, WindowNetwork
from assaylake.runtime import materialize

_WEIGHTS_PER_ROW = 512
_WEIGHT_DELTA_SCHEMA = "slot long, examples long, change binary"


@dataclass(frozen=True)
class ModelSettings:
    """Model architecture and training hyperparameters.

    A token is frequent if it occurs at least ``min_count`` times and makes up at least ``min_share`` of the corpus,
    so the network has at most ``1 / min_share + rare_classes`` outputs. Each epoch masks every token of every document,
    one at a time, unless ``mask_rate`` is below 1. An epoch runs in ``merges`` rounds: each task trains on its
    partition of that round's documents, and the weights are then averaged.
    """

    radius: int = 2
    embedding: int = 16
    hidden: int = 24
    min_count: int = 3
    min_share: float = 2e-6
    rare_classes: int = 64
    mask_rate: float = 1.0
    epochs: int = 1
    merges: int = 2
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Maps token hashes to ids: frequent tokens first, followed by the rare-token classes."""

    frequent: pd.Index
    rare_classes: int

    def encode(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Tokenize ``texts`` and return the tokens and their ids."""
        tokens = _tokens(texts)
        hashes = tokens.hashes.view(np.int64)
        token_ids = self.frequent.get_indexer(hashes)
        return tokens, np.where(
            token_ids >= 0, token_ids, len(self.frequent) + hashes % self.rare_classes
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its vocabulary, rare-class sizes and counts of rare tokens that occur at least twice."""

    vocabulary: Vocabulary
    network: WindowNetwork
    class_sizes: np.ndarray
    rare_counts: DataFrame


def train_masked_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> MaskedModel:
    """Count the tokens in every ``text`` and train the network on them, without truncation.

    Null and empty texts are ignored, and empty input returns an untrained model. Counts are exact. As with any
    parallel gradient descent, the weights vary slightly with the input partitioning.
    """
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = col("count") >= max(
        settings.min_count, settings.min_share * total_tokens
    )
    frequent_counts = counts.where(is_frequent).toArrow().sort_by("token")

    # Add one to each class count to reserve probability mass for unseen tokens.
    class_sizes = np.ones(settings.rare_classes, np.int64)
    rare_counts = counts.where(~is_frequent)
    for class_id, size in (
        rare_counts.groupBy(pmod("token", lit(settings.rare_classes)))
        .sum("count")
        .collect()
    ):
        class_sizes[class_id] += size

    vocabulary = Vocabulary(
        pd.Index(frequent_counts["token"].to_numpy()), settings.rare_classes
    )
    vocab_counts = np.concatenate([frequent_counts["count"].to_numpy(), class_sizes])
    network = WindowNetwork.untrained(
        vocab_counts,
        settings.radius,
        settings.embedding,
        settings.hidden,
        settings.seed,
    )
    for turn in range(settings.epochs * settings.merges):
        shard = texts.where(
            pmod(xxhash64("text"), lit(settings.merges)) == turn % settings.merges
        )
        deltas = shard.mapInArrow(
            partial(_train_partition, vocabulary, network, settings, turn),
            _WEIGHT_DELTA_SCHEMA,
        )
        network = replace(
            network,
            weights=network.weights + _mean_change(deltas, len(network.weights)),
        )
    return MaskedModel(
        vocabulary, network, class_sizes, rare_counts.where(col("count") > 1)
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` (lower is more typical) for each row.

    Each token of the full text is masked in turn and predicted from its left and right context, and the natural-log
    probabilities are summed. A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. Each row
    is scored independently, even if it is a duplicate or has a null id. Other columns are ignored, and empty input
    returns an empty result.
    """
    score_fn = partial(
        _score, model.vocabulary, model.network, np.log(model.class_sizes)
    )
    scores = expand_struct(
        map_texts(score_fn, "n_tokens long, by_class double, rare array<long>")
    )
    scored = materialize(
        docs.select("doc_id", scores).withColumn("row", monotonically_increasing_id())
    )
    rare_log_counts = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.rare_counts, "token")
        .groupBy("row")
        .agg(F.sum(log("count")).alias("by_count"))
    )
    total = col("by_class") + coalesce("by_count", lit(0.0))
    return scored.join(rare_log_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        total.alias("log_likelihood"),
        exp(-try_divide(total, "n_tokens")).alias("perplexity"),
    )


def _tokens(texts: pa.Array) -> Tokens:
    return Characters(texts).words(marks=PUNCTUATION)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            np.unique(_tokens(chunk).hashes.view(np.int64), return_counts=True)
            for chunk in iter_text_chunks(batch[0])
        ]
        table = pa.table(list(map(np.concatenate, zip(*counts))), ["token", "count"])
        totals = table.group_by("token", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.select(["token", "count_sum"]).rename_columns(
            ["token", "count"]
        ).to_batches()


def _train_partition(
    vocabulary: Vocabulary,
    network: WindowNetwork,
    settings: ModelSettings,
    turn: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition for round ``turn`` and yield the weight deltas in chunks keyed by offset (``slot``)."""
    rng = np.random.default_rng([settings.seed, turn, TaskContext.get().partitionId()])
    trainer = AdaGradTrainer(network, settings.learning_rate / (turn + 1) ** 0.5)
    for batch in batches:
        for chunk in iter_text_chunks(batch[0]):
            tokens, token_ids = vocabulary.encode(chunk)
            masked_idx = rng.permutation(
                np.flatnonzero(rng.random(len(token_ids)) < settings.mask_rate)
            )
            trainer.learn(
                token_ids[masked_idx],
                network.windows(token_ids, tokens.bounds)[masked_idx],
            )
    if trainer.examples:
        delta = trainer.network.weights - network.weights
        offsets = range(0, len(delta), _WEIGHTS_PER_ROW)
        delta_chunks = [
            delta[offset : offset + _WEIGHTS_PER_ROW].tobytes() for offset in offsets
        ]
        yield pa.record_batch(
            {
                "slot": offsets,
                "examples": [trainer.examples] * len(offsets),
                "change": delta_chunks,
            }
        )


def _mean_change(changes: DataFrame, size: int) -> np.ndarray:
    """Average the weight deltas per ``slot`` on the executors, so the driver collects only one weight vector."""
    mean_delta = np.zeros(size, np.float32)
    for offset, _, delta in (
        changes.repartition("slot")
        .mapInArrow(_average_weight_deltas, _WEIGHT_DELTA_SCHEMA)
        .collect()
    ):
        mean_delta[offset : offset + _WEIGHTS_PER_ROW] = np.frombuffer(
            delta, np.float32
        )
    return mean_delta


def _average_weight_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weighted_sums, counts = {}, {}
    for batch in batches:
        for offset, examples, delta in zip(*batch.to_pydict().values()):
            weighted_sums[offset] = weighted_sums.get(
                offset, 0
            ) + examples * np.frombuffer(delta, np.float32).astype(float)
            counts[offset] = counts.get(offset, 0) + examples
    if weighted_sums:
        means = [
            (weighted_sums[offset] / counts[offset]).astype(np.float32).tobytes()
            for offset in counts
        ]
        yield pa.record_batch(
            {"slot": list(counts), "examples": list(counts.values()), "change": means}
        )


def _score(
    vocabulary: Vocabulary,
    network: WindowNetwork,
    log_class_sizes: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    """Score the texts assuming a count of 1 for each rare token, and return those tokens for the count lookup."""
    tokens, token_ids = vocabulary.encode(texts)
    log_probs = network.log_probabilities(
        token_ids, network.windows(token_ids, tokens.bounds)
    )
    is_rare = token_ids >= len(vocabulary.frequent)
    text_idx = tokens.owners
    log_probs[is_rare] -= log_class_sizes[token_ids[is_rare] - len(vocabulary.frequent)]
    return struct_array(
        n_tokens=tokens.counts,
        by_class=np.bincount(text_idx, log_probs, len(texts)).astype(float),
        rare=list_array(
            text_idx[is_rare], len(texts), tokens.hashes[is_rare].view(np.int64)
        ),
    )
