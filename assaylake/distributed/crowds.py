"""Adaptive blocking keys for candidate pair generation that stay selective when many sets share a token.

Sets that must share several tokens can be joined on their first shared token in a global order, or equally on the
first two or more combined. Longer keys produce fewer pairs but more rows, so a key is extended one token at a time,
and only if its bucket is large enough for that to reduce the cost. No qualifying pair is lost either way.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from assaylake.distributed.skew import skew_join
from assaylake.runtime import materialize

# Buckets up to this size are always cheap enough to compare pairwise.
SMALL_BUCKET_SIZE = 32


def generate_blocking_keys(
    tokens: DataFrame, max_length: int, pairs_per_row: int = 1
) -> DataFrame:
    """Generate rows in which two sets share a ``key`` if their nth shared token has ``level`` <= n in both.

    ``tokens`` has one row per set (``owner``) and ``token``. ``usable`` is the set's row count, and ``place`` orders
    tokens consistently across sets. Each key keeps the columns of its first token and is extended to at most
    ``max_length`` tokens, so qualifying pairs must share at least that many. ``pairs_per_row`` is the cost of one
    row, measured in pair comparisons.
    """
    bucket_size = col("count").cast("double")
    num_pairs = bucket_size * (bucket_size - 1) / 2
    keys = tokens.filter(col("level") == 1).select(
        "*", col("token").alias("key"), col("place").alias("last")
    )
    finalized_keys = []
    for length in range(2, max_length + 1):
        buckets = keys.groupBy("key").agg(
            count("*").alias("count"), F.sum("usable").alias("rows")
        )
        buckets = buckets.filter(
            (bucket_size > SMALL_BUCKET_SIZE)
            & (col("rows") * pairs_per_row < num_pairs)
        )
        buckets = materialize(buckets.select("key", num_pairs.alias("pairs")))
        if buckets.isEmpty():
            break
        next_tokens = tokens.filter(col("level") <= length).select(
            "owner", struct("token", "place").alias("next")
        )
        extended = skew_join(
            skew_join(keys, buckets, ["key"], "semi"), next_tokens, ["owner"]
        )
        extended = extended.filter(col("next.place") > col("last")).withColumn(
            "longer", xxhash64("key", "next.token")
        )
        extended = materialize(extended)
        split_costs = (
            extended.groupBy("key", "longer")
            .count()
            .groupBy("key")
            .agg(F.sum(num_pairs + bucket_size * pairs_per_row))
        )
        keys_to_split = materialize(
            split_costs.toDF("key", "work")
            .join(buckets, "key")
            .filter(col("work") < col("pairs"))
        )
        finalized_keys.append(skew_join(keys, keys_to_split, ["key"], "anti"))
        key_updates = {"key": col("longer"), "last": col("next.place")}
        keys = (
            skew_join(extended, keys_to_split, ["key"], "semi")
            .withColumns(key_updates)
            .select(*keys.columns)
        )
    return reduce(DataFrame.unionByName, finalized_keys, keys).drop("last")
