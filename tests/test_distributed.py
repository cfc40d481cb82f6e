"""Test the skew-safe distributed primitives against brute-force results."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    spark_partition_id,
    split,
    sqrt,
    zeroifnull,
)

from assaylake.distributed import similarity
from assaylake.distributed.bloom import FILTER_WORDS, deduplicate_rows, bloom_semi_join
from assaylake.distributed.components import connected_components
from assaylake.distributed.overlaps import find_shared_members
from assaylake.distributed.ranking import with_global_rank
from assaylake.distributed.similarity import approx_similarity_join, similarity_join
from assaylake.distributed.skew import ROWS_PER_TASK_SETTING, HotKeys, with_median_input
from assaylake.runtime import materialize
from tests.builders import make_df, values

ROWS = [
    (["hot", None, f"k{i % 40}"][i % 3], i, None if i % 7 < 4 else i * 3 % 11)
    for i in range(300)
]


@pytest.fixture
def skewed(spark, tiny_tasks):
    df = materialize(make_df(spark, ROWS, "key string, id long, value long"))
    return df, HotKeys.find(df, ["key"])


def groups() -> dict:
    grouped = defaultdict(list)
    for key, row_id, value in ROWS:
        grouped[key].append((row_id, value))
    return grouped


def test_detects_hot_keys_including_null(skewed):
    assert set(values(skewed[1].table, "_hot_key")) == {"hot", None}


def test_hot_key_detection_skips_small_inputs(spark):
    assert (
        HotKeys.find(
            make_df(spark, ROWS, "key string, id long, value long"), ["key"]
        ).table
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df, hot_keys = skewed
    right_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("k2", 3), (None, 4), ("absent", 5)],
        "key string, extra int",
    )
    assert values(hot_keys.join(df, right_df, how)) == values(
        df.join(right_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df, hot_keys = skewed
    joined_df = hot_keys.join(df, make_df(spark, [("hot",)], "key string"))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 100
    assert max(partition_sizes.values()) < 50


def test_with_stats_adds_group_aggregates_to_every_row(skewed):
    df, hot_keys = skewed
    expected = {
        (row_id, len(members), sum(value or 0 for _, value in members))
        for members in groups().values()
        for row_id, _ in members
    }
    result_df = hot_keys.with_stats(
        df, size=count("*"), total=F.sum(zeroifnull("value"))
    )
    assert Counter(values(result_df, "id", "size", "total")) == Counter(expected)


def test_with_neighbours_crosses_slice_boundaries(skewed):
    df, hot_keys = skewed
    expected = []
    for members in groups().values():
        group_values = [value for _, value in members]
        for index, (row_id, _) in enumerate(members):
            previous = next(
                (
                    value
                    for value in reversed(group_values[:index])
                    if value is not None
                ),
                None,
            )
            expected.append(
                (row_id, index + 1, previous, [*group_values, None][index + 1])
            )
    result_df = hot_keys.with_neighbours(df, ["id"], "value")
    assert Counter(
        values(result_df, "id", "ordinal", "previous", "following")
    ) == Counter(expected)


def test_hot_key_medians_are_exact_for_any_parity_sign_and_ties(spark, tiny_tasks):
    rng = random.Random(4)
    near_zero = [rng.gauss(0, 1e-5) for _ in range(50)]
    pools = [
        [-3.5, 0.0, 2.0, 1e300],
        [5.0],
        [1.0, 9.0],
        [-1e300, -1e9, -7.0],
        near_zero,
    ]
    samples = {key: rng.choices(pools[key % 5], k=20 + key // 5) for key in range(30)}
    df = make_df(
        spark,
        [(key, x) for key, xs in samples.items() for x in [*xs, None]],
        "key int, x double",
    )
    medians_df = (
        with_median_input(df, ["key"], col("x"))
        .groupBy("key")
        .agg(F.median("median_input"))
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(xs) for key, xs in samples.items()
    }


def test_median_input_reduces_cardinality_and_preserves_exact_median(spark, configure):
    configure(ROWS_PER_TASK_SETTING, "1000")
    df = spark.range(240_001).select(
        (col("id") % 2).alias("key"), sqrt(col("id") * 7919 % 240_007).alias("x")
    )
    grouped = with_median_input(df, ["key"], col("x")).groupBy("key")
    for key, median, distinct_count in grouped.agg(
        F.median("median_input"), count_distinct("median_input")
    ).collect():
        expected = statistics.median(
            (i * 7919 % 240_007) ** 0.5 for i in range(key, 240_001, 2)
        )
        assert median == pytest.approx(expected, rel=1e-15)
        assert distinct_count < 100


def test_global_rank_is_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_global_rank(spark.range(1000), [col("id") % 3, desc("id")])
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    expected = sorted(range(1000), key=lambda i: (i % 3, -i))
    assert [tuple(row) for row in ranked_df.collect()] == list(
        zip(expected, range(1, 1001))
    )


@pytest.mark.parametrize("chunk_size", [60, 1_000_000])
def test_connected_components_on_long_path_star_and_small_subgraphs(
    spark, configure, chunk_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    subgraphs = [
        [(f"c{i}", f"c{i + 1}") for i in range(400)],
        [("hub", f"leaf{i}") for i in range(200)],
        [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x")],
        *[[(f"a{i}", f"b{i}")] for i in range(20)],
    ]
    edges = [edge for subgraph in subgraphs for edge in subgraph] + [
        ("alone", "alone"),
        ("x", None),
    ]
    actual = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges, "a string, b string"), chunk_size
    ).collect():
        actual[component].append(node)
    expected = [
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    ]
    assert sorted(map(sorted, actual.values())) == sorted(expected)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_shared_members_are_complete_for_pairs_meeting_min_shared(spark, min_shared):
    rng = random.Random(1)
    cells = {
        (f"g{rng.randrange(20)}", f"m{int(rng.expovariate(0.12))}"): rng.random()
        for _ in range(220)
    }
    df = make_df(
        spark,
        [(*cell, value) for cell, value in cells.items()],
        "g string, m string, v double",
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in find_shared_members(df, "g", "m", "v", min_shared).collect():
        actual[row.group_a, row.group_b].append((row.value_a, row.value_b))
    for a, b in combinations(sorted(cells), 2):
        if a[1] == b[1]:
            expected[a[0], b[0]].append((cells[a], cells[b]))

    def filter_by_min_shared(pairs: dict) -> dict:
        return {
            pair: sorted(members)
            for pair, members in pairs.items()
            if len(members) >= min_shared
        }

    assert filter_by_min_shared(actual) == filter_by_min_shared(expected) != {}


def test_members_shared_by_all_groups_add_no_candidate_pairs(spark):
    members = array(lit(-1), lit(-2), floor(col("id") / 2))
    df = spark.range(20_000).select(
        "id", explode(members).alias("member"), lit(1.0).alias("value")
    )
    assert (
        find_shared_members(df, "id", "member", "value", min_shared=3).count()
        == 10_000 * 3
    )


@pytest.mark.parametrize("min_shared", [2, 4])
def test_finds_all_pairs_sharing_only_frequent_members(spark, min_shared):
    rng = random.Random(3)
    groups = [
        {*rng.sample(range(40), rng.choice([2, 4, 4, 5, 9])), 100 + i // 3}
        for i in range(900)
    ]
    groups.append(set(range(40)))
    df = make_df(
        spark,
        [(g, m, g + m / 1000) for g, members in enumerate(groups) for m in members],
        "g int, m int, v double",
    )
    counts_df = (
        find_shared_members(df, "g", "m", "v", min_shared)
        .groupBy("group_a", "group_b")
        .count()
    )
    overlaps = (
        (a, b, len(groups[a] & groups[b]))
        for a, b in combinations(range(len(groups)), 2)
    )
    assert set(values(counts_df.filter(col("count") >= min_shared))) == {
        row for row in overlaps if row[2] >= min_shared
    }


def test_candidate_pairs_scale_linearly_with_frequent_members(spark):
    def count_candidate_pairs(num_groups: int) -> int:
        rng = random.Random(num_groups)
        rows = [
            (group, member, 1.0)
            for group in range(num_groups)
            for member in rng.sample(range(120), 5)
        ]
        result_df = find_shared_members(
            make_df(spark, rows, "g int, m int, v double"), "g", "m", "v", min_shared=5
        )
        return result_df.select("group_a", "group_b").distinct().count()

    assert count_candidate_pairs(8_000) <= 5 * count_candidate_pairs(2_000)


def random_sets() -> dict[str, set[str]]:
    rng = random.Random(2)
    base_sets = [
        set(rng.sample(range(60), rng.choice([1, 4, 10, 17, 40]))) for _ in range(20)
    ]
    variants = [
        base_set ^ set(rng.sample(range(60), rng.randrange(4)))
        for base_set in base_sets
        for _ in range(8)
    ]
    return {
        f"s{i:03d}": {"common", *map(str, tokens)} for i, tokens in enumerate(variants)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_exact_similarity_join_finds_every_pair(spark, threshold):
    sets = random_sets()
    df = make_df(
        spark,
        [(name, list(tokens)) for name, tokens in sets.items()],
        "id string, tokens array<string>",
    )
    scored = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    expected = [pair for pair in scored if pair[2] >= threshold]
    assert any(similarity == threshold for *_, similarity in expected)
    assert (
        values(similarity_join(df, threshold), "id_a", "id_b", "similarity") == expected
    )


def test_exact_similarity_join_finds_every_pair_with_frequent_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "PAIRS_PER_ROW", 1)
    rng = random.Random(5)
    sets = [
        set(rng.sample(range(40), rng.choice([1, 2, 3, 4, 6]))) for _ in range(1500)
    ]
    df = make_df(
        spark,
        [(i, list(tokens)) for i, tokens in enumerate(sets)],
        "id int, tokens array<int>",
    )
    pairs = combinations(range(len(sets)), 2)
    expected = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= 0.5 * len(sets[a] | sets[b])
    }
    assert Counter(values(similarity_join(df, 0.5), "id_a", "id_b")) == Counter(
        expected
    )


def test_approx_similarity_join_has_no_false_positives_and_high_recall(
    spark, tiny_tasks
):
    sets = random_sets()
    df = make_df(
        spark,
        [(name, list(tokens)) for name, tokens in sets.items()],
        "id string, tokens array<string>",
    )
    actual = values(
        approx_similarity_join(df, col("id") < "s100", 0.8),
        "id_a",
        "id_b",
        "similarity",
    )
    scored = {
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a in sets
        if a < "s100"
        for b in sets
    }
    expected = {pair for pair in scored if pair[2] >= 0.8}
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)


def test_approx_similarity_join_excludes_ids_from_band_shuffle(spark, monkeypatch):
    shuffled_dtypes = []
    pair_join = similarity.pair_join

    def pair_join_spy(left_df, right_df, *args):
        shuffled_dtypes.extend(
            [dtype for _, dtype in side.dtypes] for side in (left_df, right_df)
        )
        return pair_join(left_df, right_df, *args)

    monkeypatch.setattr(similarity, "pair_join", pair_join_spy)
    query = "a b c d e"
    reordered = "e d c b a"
    superset = "a b c d e f"
    dissimilar = "a b x y z"
    df = make_df(
        spark, [(query,), (reordered,), (superset,), (dissimilar,)], "id string"
    )
    result_df = approx_similarity_join(
        df, col("id") == query, 0.8, tokens_of=lambda text: split(text, " ")
    )
    expected = [(query, query, 1.0), (query, superset, 5 / 6), (query, reordered, 1.0)]
    assert sorted(values(result_df, "id_a", "id_b", "similarity")) == expected
    assert shuffled_dtypes == [["int", "bigint", "bigint"]] * 2


@pytest.mark.parametrize(("words", "most"), [(FILTER_WORDS, 510), (1, 5001)])
def test_bloom_semi_join_has_no_false_negatives_even_with_saturated_filter(
    spark, words, most
):
    df = make_df(
        spark, [(None, 0), *((i, i % 10) for i in range(5000))], "key long, part long"
    )
    candidates = bloom_semi_join(
        df, df.filter("part = 0"), ["key", "part"], words
    ).collect()
    assert Counter(row.key for row in candidates if row.part == 0) == Counter(
        [None, *range(0, 5000, 10)]
    )
    assert len(candidates) <= most
    assert bloom_semi_join(df, df.filter("part < 0"), ["key"], words).isEmpty()


@pytest.mark.parametrize("words", [FILTER_WORDS, 1])
def test_deduplicate_rows_drops_only_exact_duplicates_even_with_saturated_filter(
    spark, words
):
    unique = [(i, f"v{i}") for i in range(500)]
    rows = [
        *unique,
        *unique[::10],
        *[unique[7]] * 100,
        (3, "other"),
        (4, None),
        (4, None),
        *[(None, "a")] * 2,
    ]
    df = materialize(
        make_df(spark, [*rows, (None, None)], "key long, value string").repartition(3)
    )
    assert values(deduplicate_rows(df, ["key"], words)) == sorted(
        {*rows, (None, None)}, key=repr
    )
    assert values(deduplicate_rows(df.filter("key = 1"), ["key"], words)) == [(1, "v1")]
    assert deduplicate_rows(df.filter("key < 0"), ["key"], words).isEmpty()
