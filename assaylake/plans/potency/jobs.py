"""Potency jobs: panel and all-target analyses, assay comparisons and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import assays, mining, potency, sketches
from assaylake.plans.inputs import load_all_measurements, load_panel_silver
from assaylake.runtime import materialize
from assaylake.sources.tables import read_table
from assaylake.sources.workspace import Workspace


def mine_distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds measured under two or more panel labels, both as registered and with salts merged."""
    return mining.with_rendered_labels(
        mining.find_multitarget_compounds(load_panel_silver(spark, data_dir))
    )


def potency_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the molecule-by-label matrix and encode each row as a string: A strong, M medium, B weak, - untested."""
    panel = read_table(spark, data_dir, "panel")
    labels = mining.get_panel_labels(panel)
    potency_rows = materialize(
        mining.build_potency_rows(load_panel_silver(spark, data_dir), panel)
    )
    Workspace(spark, output_dir).store(
        "potency_matrix", mining.pivot_potency_matrix(potency_rows, labels)
    )
    return mining.build_matrix_profiles(potency_rows, len(labels))


def potency_band_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements and molecules by label and potency band, with all subtotals."""
    return mining.build_band_cube(load_panel_silver(spark, data_dir))


def frequent_target_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four panel labels hit by the same molecules, and compute their lift."""
    return mining.find_frequent_label_sets(load_panel_silver(spark, data_dir))


def top_molecules_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every target's ten most potent molecules."""
    return potency.get_top_molecules(load_all_measurements(spark, data_dir))


def molecule_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each molecule's top two targets by potency and its fold selectivity for the first."""
    return potency.compute_selectivity(load_all_measurements(spark, data_dir))


def target_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List target pairs that share at least three molecules, with their potency correlation."""
    return potency.compute_target_overlaps(load_all_measurements(spark, data_dir))


def off_panel_liabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each potent panel molecule is also potent on an off-panel target, a risk of side effects."""
    return potency.find_off_panel_activity(
        load_all_measurements(spark, data_dir), read_table(spark, data_dir, "panel")
    )


def ligand_efficiency_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's Pareto front of potency and lipophilic efficiency."""
    return potency.compute_efficiency_front(load_all_measurements(spark, data_dir))


def potency_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new molecules, mean potency and new potency highs by target and publication year."""
    return potency.compute_yearly_trend(load_all_measurements(spark, data_dir))


def mutation_potency_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the resistance conferred by each target mutation, relative to the wild type."""
    return potency.compute_mutation_shifts(load_all_measurements(spark, data_dir))


def species_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per gene, how well potency in each animal species agrees with potency in humans."""
    target_dictionary = read_table(spark, data_dir, "target_dictionary")
    return potency.compute_species_differences(
        load_all_measurements(spark, data_dir), target_dictionary
    )


def assay_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of a target's assays that share at least five molecules, as a check before pooling results."""
    return assays.compute_assay_agreement(load_all_measurements(spark, data_dir))


def assay_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each target's assays into connected components linked by shared molecules.

    Assays can only be calibrated against others in the same component.
    """
    return assays.networks(load_all_measurements(spark, data_dir))


def adjust_assay_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute potency per molecule and target, corrected for per-assay offsets."""
    return assays.compute_bias_adjusted_potencies(
        load_all_measurements(spark, data_dir)
    )


def approx_molecule_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store mergeable sketches per target and band, and use them to estimate distinct molecules at each level."""
    molecule_sketches = sketches.molecule_sketches(
        load_all_measurements(spark, data_dir)
    )
    return sketches.estimate_distinct_molecules(
        Workspace(spark, output_dir).store("molecule_sketches", molecule_sketches)
    )


def approx_potency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each target's potency quantiles, for comparison with the fixed band thresholds."""
    return sketches.estimate_potency_quantiles(load_all_measurements(spark, data_dir))


def approx_frequent_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reference compounds that account for at least 0.5% of a label's rows, using bounded memory."""
    return sketches.find_frequent_molecules(load_panel_silver(spark, data_dir))
