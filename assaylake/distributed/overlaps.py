"""Set overlap join: find the shared members of group pairs that may reach a minimum overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from assaylake.distributed.crowds import SMALL_BUCKET_SIZE, generate_blocking_keys
from assaylake.distributed.ranking import top_per_group
from assaylake.distributed.skew import pair_join, skew_join, with_group_stats
from assaylake.runtime import materialize


def find_shared_members(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    value_col: str,
    min_shared: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row with ``group_a < group_b``, ``value_a`` and ``value_b`` per member that two groups share.

    ``memberships`` has one row per group and member. Only groups in the same ``scope`` are compared. Every pair
    with at least ``min_shared`` shared members is returned in full; pairs with fewer may also appear.

    Rare members, which belong to few groups, are self-joined. That would be quadratic for *frequent* members, so they
    are only looked up for candidate pairs: those that share a rare member or may share enough frequent ones alone.
    """
    keyed = memberships.select(
        struct(*scope, col(group_col).alias("name")),
        struct(*scope, member_col),
        value_col,
    )
    with_counts = with_group_stats(
        keyed.toDF("group", "member", "value"), ["member"], groups=count("*")
    )
    is_frequent = col("groups") > SMALL_BUCKET_SIZE
    with_sizes = with_group_stats(
        with_counts.filter("groups > 1"),
        ["group"],
        size=count("*"),
        usable=count_if(is_frequent),
    )
    # Owners compare by frequent member count first, so side a of a pair has fewer members to look up.
    eligible = with_sizes.filter(col("size") >= min_shared).withColumn(
        "owner", struct("usable", "group")
    )
    eligible = materialize(eligible.select("owner", "member", "value", "groups"))

    def select_side(df: DataFrame, side: str) -> DataFrame:
        return df.select("member", "owner", "value").toDF(
            "member", side, f"value_{side}"
        )

    rare = eligible.filter(~is_frequent)
    frequent = eligible.filter(is_frequent)
    rare_matches = materialize(
        select_side(rare, "a")
        .join(select_side(rare, "b"), "member")
        .filter("a < b")
        .drop("member")
    )
    candidates = (
        rare_matches.filter("a.usable > 0")
        .select("a", "b")
        .union(_pairs_on_common_members(frequent, min_shared))
        .distinct()
    )
    frequent_matches = skew_join(
        skew_join(candidates, select_side(frequent, "a"), ["a"]),
        select_side(frequent, "b"),
        ["b", "member"],
    )

    a, b = (
        struct(col(f"{side}.group.name"), col(f"value_{side}").alias("value"))
        for side in "ab"
    )
    first, second = least(a, b), greatest(a, b)
    scope_cols = [f"a.group.{key}" for key in scope]
    shared = rare_matches.unionByName(frequent_matches.drop("member"))
    ordered = shared.select(
        *scope_cols, first["name"], second["name"], first["value"], second["value"]
    )
    return ordered.toDF(*scope, "group_a", "group_b", "value_a", "value_b")


def _pairs_on_common_members(frequent: DataFrame, min_shared: int) -> DataFrame:
    """Generate candidate pairs by prefix filtering on frequent members, ordered rarest first.

    The nth shared member must be followed by enough members of its group to reach ``min_shared``.
    """
    sort_key = struct("groups", "member").alias("place")
    members = frequent.filter(col("owner.usable") >= min_shared).select(
        "owner", sort_key
    )
    most_frequent = top_per_group(members, ["owner"], [desc("place")], min_shared)
    tokens = members.join(most_frequent, ["owner", "place"], "left").select(
        "*",
        "owner.usable",
        xxhash64("place.member").alias("token"),
        coalesce(min_shared + 1 - col("rank"), lit(1)).alias("level"),
    )
    keys = materialize(
        generate_blocking_keys(materialize(tokens), min_shared).select("key", "owner")
    )
    return (
        pair_join(keys.toDF("key", "a"), keys.toDF("key", "b"), ["key"])
        .filter("a < b")
        .select("a", "b")
    )
