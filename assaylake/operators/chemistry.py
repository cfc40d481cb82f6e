"""Structure-based relationships between molecules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from assaylake.distributed.components import connected_components
from assaylake.distributed.ranking import first_per_group, with_global_rank
from assaylake.distributed.similarity import approx_similarity_join, similarity_join
from assaylake.distributed.skew import pair_join, skew_join, with_group_stats
from assaylake.functions.potency import POTENT, log_difference
from assaylake.functions.structures import FRAGMENT_LENGTH, fragments, ring_scaffold
from assaylake.functions.text import blank_to_null
from assaylake.runtime import materialize, repartition_if_small
from assaylake.schemas import ASSAY, TARGET

CLIFF_SIMILARITY, CLIFF_GAP = 0.7, 2.0
ANALOG_SIMILARITY = 0.8

LARGE_ASSAY_THRESHOLD = 500
_SLOT_WIDTH, _MAX_SLOT = 0.25, 12


def find_activity_cliffs(
    measurements: DataFrame,
    min_similarity: float = CLIFF_SIMILARITY,
    min_gap: float = CLIFF_GAP,
) -> DataFrame:
    """Find all pairs of similar molecules in the same assay whose potencies differ by at least ``min_gap``."""
    valid_measurements = measurements.filter(
        (col("standard_relation") == "=")
        & (col(ASSAY) != "")
        & (length("smiles") >= FRAGMENT_LENGTH)
    )
    max_potencies = first_per_group(
        valid_measurements, [ASSAY, "id_farmaco"], [desc("pchembl"), "activity_id"]
    )
    with_assay_stats = with_group_stats(
        max_potencies.select(ASSAY, "id_farmaco", "pchembl", "smiles"),
        [ASSAY],
        low=F.min("pchembl"),
        high=F.max("pchembl"),
        # Round to whole tenths so the sum is order-independent and the mean is deterministic across task retries.
        mean_tenths=avg(rint(least("pchembl", lit(100.0)) * 10)),
        molecules=count("*"),
    )

    def meets_min_gap(strong: Column, weak: Column) -> Column:
        return log_difference(strong, weak) >= min_gap

    can_be_strong = meets_min_gap(col("pchembl"), col("low"))
    can_be_weak = meets_min_gap(col("high"), col("pchembl"))
    strong_buckets, weak_buckets = _potency_join_keys(min_gap)
    fragment_sets = repartition_if_small(
        with_assay_stats.filter(can_be_strong | can_be_weak), ASSAY, "id_farmaco"
    ).select(
        ASSAY,
        struct("id_farmaco", "pchembl").alias("id"),
        fragments(col("smiles")).alias("tokens"),
        when(can_be_strong, strong_buckets).alias("as_strong"),
        when(can_be_weak, weak_buckets).alias("as_weak"),
    )
    pairs = similarity_join(
        fragment_sets,
        min_similarity,
        scope=[ASSAY],
        wanted=lambda strong, weak: meets_min_gap(strong["pchembl"], weak["pchembl"]),
        slots=(col("as_strong"), col("as_weak")),
    )
    return pairs.select(
        ASSAY,
        col("id_a.id_farmaco").alias("strong_id"),
        col("id_b.id_farmaco").alias("weak_id"),
        "similarity",
        log_difference(col("id_a.pchembl"), col("id_b.pchembl")).alias("gap"),
    )


def _potency_join_keys(min_gap: float) -> tuple[Column, Column]:
    """Build bucketed join keys for the strong and weak sides to prune pairs that are too close in potency.

    After shifting both potencies towards each other by half of ``min_gap``, a cliff's strong molecule is still
    at or above its weak one. The pair joins on the bucket (slot) between the two that is closest to the assay
    mean. Most molecules are near the mean, so they need only one bucket. Small assays are not worth bucketing.
    """
    max_bucket = when(col("molecules") >= LARGE_ASSAY_THRESHOLD, _MAX_SLOT).otherwise(0)

    def get_bucket(shift: float) -> Column:
        offset = (col("pchembl") + shift - col("mean_tenths") / 10) / _SLOT_WIDTH
        return floor(greatest(least(offset, max_bucket), -max_bucket))

    # The small tolerance covers gaps that only reach the threshold after rounding.
    strong = get_bucket(1e-5 - min_gap / 2)
    weak = get_bucket(min_gap / 2)
    return sequence(least(strong, lit(0)), strong), sequence(
        weak, greatest(weak, lit(0))
    )


def find_analogs(
    silver: DataFrame, activities: DataFrame, min_similarity: float = ANALOG_SIMILARITY
) -> DataFrame:
    """Search ``activities`` for close analogs of the molecules that are potent in ``silver``.

    The search is approximate and may miss a few matches. Structures are deduplicated first, so one that is
    registered under many ids is compared only once.
    """
    leads = silver.filter(col("pchembl") >= POTENT).select(
        "id_farmaco", lit(True).alias("is_lead")
    )
    molecule_smiles = activities.select(
        col("molecule_chembl_id").alias("id_farmaco"),
        col("canonical_smiles").alias("id"),
    ).filter((col("id_farmaco") != "") & (length("id") >= FRAGMENT_LENGTH))
    molecules = materialize(
        molecule_smiles.unionByName(leads, allowMissingColumns=True)
        .groupBy("id_farmaco")
        .agg(F.min("id").alias("id"), bool_or("is_lead").alias("is_lead"))
        .dropna(subset="id")
    )
    structures = molecules.groupBy("id").agg(bool_or("is_lead").alias("is_lead"))
    structure_pairs = approx_similarity_join(
        repartition_if_small(structures, "id"),
        col("is_lead"),
        min_similarity,
        tokens_of=fragments,
    )

    lead_ids = (
        molecules.filter("is_lead").select("id_farmaco", "id").toDF("lead_id", "id_a")
    )
    analog_ids = molecules.select("id_farmaco", "id").toDF("analog_id", "id_b")
    pairs = pair_join(
        analog_ids, pair_join(lead_ids, structure_pairs, ["id_a"]), ["id_b"]
    )
    return pairs.filter(col("lead_id") != col("analog_id")).select(
        "lead_id", "analog_id", "similarity"
    )


def rank_scaffold_series(measurements: DataFrame) -> DataFrame:
    """Group each target's molecules by ring scaffold and rank the series by size, then by maximum potency.

    Each molecule uses its maximum potency and lexicographically smallest SMILES for that target.
    Molecules with no rings or no parseable structure form one series per target with a null scaffold.
    """
    molecules = materialize(
        measurements.groupBy(TARGET, "id_farmaco").agg(
            F.max("pchembl").alias("pchembl"), F.min("smiles").alias("smiles")
        )
    )
    structures = repartition_if_small(
        molecules.select("smiles").dropna().distinct(), "smiles"
    )
    scaffolds = structures.select(
        "smiles", ring_scaffold(col("smiles")).alias("scaffold")
    )
    lead = F.min(struct(-col("pchembl"), "id_farmaco", "smiles"))
    series = (
        skew_join(
            molecules, scaffolds.select("smiles", "scaffold.*"), ["smiles"], "left"
        )
        .groupBy(TARGET, "scaffold_id", "rings", "atoms")
        .agg(
            count("*").alias("molecules"),
            count_if(col("pchembl") >= POTENT).alias("potent_molecules"),
            F.max("pchembl").alias("best_pchembl"),
            avg("pchembl").alias("potencia_media"),
            lead["id_farmaco"].alias("lead_id"),
            lead["smiles"].alias("lead_smiles"),
        )
    )
    # Rank with a range sort instead of a window to avoid skew: one target may have a large share of all series.
    ranked = with_global_rank(
        series,
        [TARGET, desc("molecules"), desc("best_pchembl"), "scaffold_id"],
        "place",
    )
    rank = (col("place") - col("first_place") + 1).alias("rank")
    return with_group_stats(ranked, [TARGET], first_place=F.min("place")).select(
        TARGET, rank, *series.columns[1:]
    )


def resolve_compound_identities(activities: DataFrame) -> DataFrame:
    """Group the ids of the same compound by transitively following salt-parent links and identical structures."""
    molecule_records = materialize(
        activities.filter(col("molecule_chembl_id") != "")
        .select(
            col("molecule_chembl_id").alias("node"),
            blank_to_null(col("parent_molecule_chembl_id")).alias("parent"),
            blank_to_null(col("canonical_smiles")).alias("smiles"),
        )
        .distinct()
    )
    # Link each id only to the minimum id with the same structure, which connects them without generating all pairs.
    structure_links = with_group_stats(
        molecule_records.select("node", "smiles").dropna(),
        ["smiles"],
        twin=F.min("node"),
    )
    edges = molecule_records.select("node", "parent").union(
        structure_links.select("node", "twin")
    )
    molecules = (
        molecule_records.select(explode(array("node", "parent")).alias("node"))
        .dropna()
        .distinct()
    )
    molecule_components = molecules.join(
        connected_components(edges), "node", "left"
    ).select(
        col("node").alias("molecule_id"),
        coalesce("component", "node").alias("component"),
    )
    grouped = with_group_stats(
        molecule_components,
        ["component"],
        group_id=F.min("molecule_id"),
        group_size=count("*"),
    )
    return grouped.select("molecule_id", "group_id", "group_size")
