"""Jobs that compare and group molecules by structure."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import chemistry
from assaylake.plans.inputs import load_all_measurements, load_panel_silver
from assaylake.sources.tables import read_table


def activity_cliffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of structurally similar molecules in an assay whose potencies differ at least 100-fold."""
    return chemistry.find_activity_cliffs(load_all_measurements(spark, data_dir))


def approx_analog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all molecules for close analogs of the potent panel molecules. Similarity scores are exact."""
    return chemistry.find_analogs(
        load_panel_silver(spark, data_dir), read_table(spark, data_dir, "activities")
    )


def scaffold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target's chemical series (molecules sharing a ring scaffold) by size and potency."""
    return chemistry.rank_scaffold_series(load_all_measurements(spark, data_dir))


def molecule_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each molecule ID to the group of IDs that refer to the same compound."""
    return chemistry.resolve_compound_identities(
        read_table(spark, data_dir, "activities")
    )
