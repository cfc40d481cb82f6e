"""Screening panels derived from disease evidence, and the molecules that are potent on several of their targets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_min,
    arrays_overlap,
    bit_count,
    bit_get,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from assaylake.distributed.bloom import bloom_semi_join
from assaylake.distributed.ranking import (
    first_per_group,
    top_per_group,
    with_global_rank,
)
from assaylake.distributed.skew import pair_join, skew_join
from assaylake.functions.potency import POTENT
from assaylake.functions.rendering import render_labels
from assaylake.operators import targets
from assaylake.operators.genes import build_gene_index
from assaylake.operators.silver import compute_max_potency
from assaylake.runtime import evaluate_once, materialize, shuffle_partitions
from assaylake.schemas import TARGET

SHORTLIST_SIZE = 10

# Molecules with up to this many targets are exploded into all target combinations (at most 247 rows each).
MAX_COMBINED_TARGETS = 8


def resolve_symbols(
    responses: DataFrame, dictionary: DataFrame, top_n: int
) -> DataFrame:
    """Resolve the ``symbol`` of each disease's ``top_n`` associations to a target id, or null if unmatched."""
    top_associations = targets.top_n(targets.associations(responses, "symbol"), top_n)
    symbols = top_associations.select(
        "disease_id", "symbol", lower("symbol").alias("gene")
    )
    return skew_join(symbols, build_gene_index(dictionary), ["gene"], "left").select(
        "disease_id", "symbol", TARGET
    )


def build_shortlists(
    panels: DataFrame, measurements: DataFrame, size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return each disease's top molecules among those potent on at least two targets in its materialized panel.

    Molecules are counted and ranked once per target combination, then each disease is joined to the combinations in
    its panel. Only promiscuous molecules, which have too many combinations to enumerate, are matched directly.
    """
    # Encode targets as integers, rarest first, because integer arrays are cheaper to compare than arrays of ids.
    panel_counts = panels.groupBy(TARGET).agg(F.count("*").alias("panels"))
    target_index = materialize(
        with_global_rank(panel_counts, ["panels", TARGET], "number").drop("panels")
    )
    hits = skew_join(
        compute_max_potency(measurements.filter(col("pchembl") >= POTENT), TARGET),
        target_index,
        [TARGET],
    )
    molecules = _build_target_lists(hits, "id_farmaco", "pchembl")
    diseases = _build_target_lists(
        skew_join(panels, target_index, [TARGET]), "disease_id", TARGET
    )

    # These rows are small but expensive to process, so without repartitioning they would get too few tasks.
    disease_panels = diseases.select("disease_id", col("targets.number").alias("panel"))
    disease_panels = disease_panels.repartition(
        shuffle_partitions(panels.sparkSession), "disease_id"
    )
    is_promiscuous = F.size("targets") > MAX_COMBINED_TARGETS
    top_promiscuous, promiscuous_counts = _match_by_molecule(
        disease_panels, molecules.filter(is_promiscuous), size
    )
    candidates, counts = _match_by_combination(
        disease_panels, molecules.filter(~is_promiscuous), top_promiscuous, size
    )

    candidates = candidates.unionByName(top_promiscuous.drop("rank")).repartition(
        "disease_id"
    )
    deduplicated = first_per_group(
        candidates, ["disease_id", "id_farmaco"], [F.size("shared").desc()]
    )
    totals = (
        counts.unionByName(promiscuous_counts)
        .groupBy("disease_id")
        .agg(F.sum("count").alias("candidates"))
    )
    id_lookup = diseases.select("disease_id", map_from_entries("targets").alias("ids"))
    ranked = (
        _top_candidates(deduplicated, "disease_id", size)
        .join(totals, "disease_id")
        .join(id_lookup, "disease_id")
    )
    target_count = F.size("shared").cast("long").alias("num_dianas")
    shared_ids = transform("shared", lambda index: col("ids")[index])
    target_list = render_labels(sort_array(shared_ids)).alias("lista_dianas")
    return ranked.select(
        "disease_id",
        "rank",
        "id_farmaco",
        target_count,
        target_list,
        "weakest_pchembl",
        "candidates",
    )


def _build_target_lists(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Materialize a sorted ``targets`` array of (``number``, ``value_col``) per ``key`` with at least two targets."""
    target_list = sort_array(collect_set(struct("number", value_col))).alias("targets")
    return materialize(
        rows.groupBy(key).agg(target_list).filter(F.size("targets") >= 2)
    )


def _top_candidates(candidates: DataFrame, key: str, size: int) -> DataFrame:
    return top_per_group(
        candidates,
        [key],
        [F.size("shared").desc(), desc("weakest_pchembl"), "id_farmaco"],
        size,
    )


def _ranking_key(pchembl: str) -> Column:
    """Build a molecule's sort key, excluding the id tie-breaker. Greater values rank higher."""
    return struct(F.size("shared").alias("targets"), col(pchembl).alias("pchembl"))


def _match_by_molecule(
    disease_panels: DataFrame, molecules: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each disease's top ``molecules`` and candidate ``count``, joining on the least potent shared target."""
    weakest_first = sort_array(
        transform("targets", lambda hit: struct(hit["pchembl"], hit["number"]))
    )
    exploded = molecules.withColumn("targets", weakest_first).select(
        "*", posexplode("targets").alias("place", "hit")
    )
    hits = exploded.filter(col("place") < F.size("targets") - 1).select(
        "id_farmaco",
        "hit.number",
        col("hit.pchembl").alias("weakest_pchembl"),
        F.slice("targets.number", 1, col("place")).alias("weaker"),
        F.slice("targets.number", col("place") + 1, F.size("targets")).alias("rest"),
    )
    joined = pair_join(
        materialize(hits),
        disease_panels.withColumn("number", explode("panel")),
        ["number"],
    )
    overlaps = evaluate_once(
        joined.filter(~arrays_overlap("weaker", "panel")),
        shared=array_intersect("rest", "panel"),
    )
    matches = overlaps.filter(F.size("shared") >= 2).select(
        "disease_id", "id_farmaco", "shared", "weakest_pchembl"
    )
    matches = materialize(matches)
    return (
        materialize(_top_candidates(matches, "disease_id", size)),
        matches.groupBy("disease_id").count(),
    )


def _match_by_combination(
    disease_panels: DataFrame,
    molecules: DataFrame,
    top_promiscuous: DataFrame,
    size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each disease's shortlist candidates from ``molecules`` and its match ``count`` before pruning.

    The ranked ``top_promiscuous`` matches help prune combinations that cannot make the shortlist. A top molecule
    for a disease is also a top molecule for exactly their ``shared`` targets. It may appear again for a subset
    of those targets.
    """
    exploded = materialize(_explode_target_combinations(molecules))
    ranked = materialize(_top_candidates(exploded, "shared", size))
    last_ranked = ranked.filter(col("rank") == size).select(
        "shared", col("weakest_pchembl").alias("last")
    )
    summaries = exploded.groupBy("shared").agg(
        F.count("*").alias("molecules"), F.max("weakest_pchembl").alias("first")
    )
    matches = _find_panel_combinations(
        disease_panels, summaries.join(last_ranked, "shared", "left")
    )

    window = Window.partitionBy("disease_id")
    set_size = F.size("shared")
    # Inclusion-exclusion: a molecule's weights sum to one over all combinations of two or more shared targets.
    count = F.sum(
        when(set_size % 2 == 0, set_size - 1).otherwise(1 - set_size) * col("molecules")
    ).over(window)
    # The last entry of any full top-N list sets a cutoff that a combination's top molecule must reach.
    cutoff = F.max(when(isnotnull("last"), _ranking_key("last"))).over(window)
    prior_cutoffs = top_promiscuous.filter(col("rank") == size).select(
        "disease_id", _ranking_key("weakest_pchembl").alias("bar")
    )
    scored = matches.join(prior_cutoffs, "disease_id", "left").withColumns(
        {"count": count, "bar": greatest("bar", cutoff)}
    )
    # Null out pruned combinations instead of dropping them, so a disease with no candidates left keeps its count.
    candidate = when(
        isnull("bar") | (_ranking_key("first") >= col("bar")), col("shared")
    ).alias("shared")
    candidates = materialize(scored.select("disease_id", candidate, "count").distinct())
    return (
        skew_join(candidates.drop("count"), ranked.drop("rank"), ["shared"]),
        candidates.drop("shared").distinct(),
    )


def _explode_target_combinations(molecules: DataFrame) -> DataFrame:
    """Return one row per molecule and combination of two or more of its targets, with the minimum potency."""
    bitmasks = explode(sequence(lit(1), F.pow(2, F.size("targets")).cast("int") - 1))
    subset = F.filter("targets", lambda _, index: bit_get("choice", index) == 1).alias(
        "chosen"
    )
    exploded = (
        molecules.withColumn("choice", bitmasks)
        .filter(bit_count("choice") >= 2)
        .select("id_farmaco", subset)
    )
    return exploded.select(
        "id_farmaco",
        col("chosen.number").alias("shared"),
        array_min("chosen.pchembl").alias("weakest_pchembl"),
    )


def _find_panel_combinations(
    disease_panels: DataFrame, combinations: DataFrame
) -> DataFrame:
    """Match each disease to the ``combinations`` contained in its panel, joining on their two rarest targets."""
    join_keys = {"rarest": get("shared", 0), "second": get("shared", 1)}
    keyed = materialize(
        combinations.withColumns(
            {**join_keys, "rest": F.slice("shared", 3, F.size("shared"))}
        )
    )
    pairs = disease_panels
    for key in join_keys:
        # Only the targets after the current position are still needed.
        suffix = F.slice("panel", col("place") + 2, F.size("panel"))
        pairs = (
            pairs.select("*", posexplode("panel").alias("place", key))
            .withColumn("panel", suffix)
            .drop("place")
        )
    joined = pair_join(
        keyed, bloom_semi_join(pairs, keyed, list(join_keys)), list(join_keys)
    )
    return joined.filter(F.size(array_except("rest", "panel")) == 0).select(
        "disease_id", *combinations.columns
    )
