"""Mix sources to target weights by Poisson resampling, using only native Spark expressions.

A source that should contribute twice its size gets a repetition rate of 2. The number of copies of each document is
drawn from a Poisson distribution with that mean, and all copies are then shuffled into one global random order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from assaylake.distributed.skew import skew_join
from assaylake.llm.corpus import deterministic_uniform
from assaylake.runtime import materialize

TEMPERATURE = 2.0

# Tabulate the distribution within this many standard deviations of its mean. The remaining tail probability is
# below double precision.
_POISSON_TAIL_STDDEVS = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` zero or more times and sort the result by a random ``shuffle_key``.

    See :func:`repetition_rates` for the options. ``copy`` is the zero-based index of each copy of a row. ``copy`` and
    ``shuffle_key`` overwrite input columns of the same name; other columns pass through. Sampling uses a hash of
    ``seed``, ``doc_id`` and ``text``, so it is deterministic across partitionings and retries. Rows with a null id
    still get different draws by text, and duplicate rows get the same draw. Null and empty texts are replicated at
    their source's rate. Empty input returns an empty result.
    """
    cdf_tables = materialize(
        _build_poisson_cdf_tables(repetition_rates(docs, weights, temperature, epochs))
    )
    row_hash = xxhash64(lit(seed), "doc_id", "text").alias("lot")
    rows = docs.select(struct("*").alias("row"), _null_safe_source_key(), row_hash)
    with_draws = skew_join(rows, cdf_tables, ["key"]).withColumn(
        "draw", deterministic_uniform("lot")
    )
    n_copies = col("fewest") + F.size(
        F.filter("cumulative", lambda cum_prob: cum_prob <= col("draw"))
    )
    replicated = with_draws.select(
        "row", "lot", posexplode(array_repeat(lit(True), n_copies.cast("int")))
    )
    keyed = replicated.select(
        "row", col("pos").alias("copy"), xxhash64("lot", "pos").alias("shuffle_key")
    )
    doc_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("copy", "shuffle_key")
    ]
    return keyed.orderBy("shuffle_key").select(*doc_cols, "copy", "shuffle_key")


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its text ``size`` in bytes, target ``weight`` and required repetition ``rate``.

    The expected size of the mixture is ``epochs`` times the text size of ``docs``. ``weights`` are normalized to sum
    to 1 over the sources that have text; a source that is missing from ``weights`` or has no text gets a rate of 0.
    Null is treated as a regular source. The default weights are ``size ** (1 / temperature)``, which upsamples small
    sources.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights must not be negative."
        )
    size = col("size")
    source_sizes = docs.groupBy("source").agg(
        coalesce(F.sum(octet_length("text")), lit(0)).alias("size")
    )
    raw_weight = (
        size ** (1 / temperature) if weights is None else _lookup_source_weight(weights)
    )
    weighted_sources = materialize(
        source_sizes.withColumn("wish", when(size > 0, raw_weight).otherwise(0.0))
    )
    total_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("wish")
    ).first()
    weight = col("wish") / (total_weight or 1.0)
    rate = when(size > 0, weight * epochs * (total_size or 0) / size).otherwise(0.0)
    return weighted_sources.select(
        "source", "size", weight.alias("weight"), rate.alias("rate")
    )


def _null_safe_source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return concat_ws(
        ":", isnull("source").cast("string"), col("source").cast("string")
    ).alias("key")


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    matches = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*matches, lit(0.0))


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF: the ``cumulative`` probabilities of copy counts starting at ``fewest``.

    Probabilities are computed in log space from ratios of successive terms, since ``exp(-rate)`` underflows for
    large rates.
    """
    rate, count = col("rate"), col("count")
    half_width = _POISSON_TAIL_STDDEVS * (sqrt(rate) + 1)
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("key")
    running_window = source_window.orderBy("count")
    return (
        rates.filter(rate > 0)
        .select(_null_safe_source_key(), "rate", explode(counts).alias("count"))
        .withColumn(
            "odds",
            exp(
                F.sum(when(count > 0, log(rate / count)).otherwise(0.0)).over(
                    running_window
                )
            ),
        )
        .withColumn(
            "cumulative",
            F.sum("odds").over(running_window) / F.sum("odds").over(source_window),
        )
        .groupBy("key")
        .agg(
            F.min("count").alias("fewest"),
            sort_array(collect_list("cumulative")).alias("cumulative"),
        )
    )
