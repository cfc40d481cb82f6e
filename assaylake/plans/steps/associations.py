"""Pipeline steps from raw responses to classified targets and their drugs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from assaylake.functions import numbers, scores
from assaylake.operators import drugs, reports, targets
from assaylake.plans.inputs import load_response_tables
from assaylake.sources.csv_files import stringify_nested_columns
from assaylake.sources.tables import read_table

_ENTRY_KEYS = ("disease_id", "pos")


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each entry's target into ID, symbol and name columns."""
    return _entries(spark, data_dir, "symbol", "name").select(
        *_ENTRY_KEYS, "target_id", "symbol", "name"
    )


def first_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first target class of each entry."""
    return _select_per_entry(
        spark,
        data_dir,
        "classes",
        scores.first_class(col("classes")).alias("target_class"),
    )


def scores_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each entry's datatype scores by ID and explode them to one row per ID."""
    exploded_scores = explode(scores.scores_to_map(col("datatype"))).alias(
        "evidence_id", "score"
    )
    return _select_per_entry(spark, data_dir, "datatype", exploded_scores)


def score_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's score for every datatype, defaulting to 0 when missing."""
    score_columns = [
        scores.score_or_zero(col("datatype"), datatype).alias(datatype)
        for datatype in targets.DATATYPES
    ]
    return _select_per_entry(spark, data_dir, "datatype", *score_columns)


def max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded maximum of each entry's two genetic datasource scores."""
    genetic_score = scores.max_score(
        col("datasource"), targets.BY_DATASOURCE.aspects["genetic"]
    )
    return _select_per_entry(
        spark, data_dir, "datasource", genetic_score.alias("genetic")
    )


def round_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's overall score, both unrounded and rounded to three and four decimal places."""
    rounded_columns = [
        numbers.round_half_even(col("score"), scale).alias(f"score_{scale}")
        for scale in (3, 4)
    ]
    return _entries(spark, data_dir).select(*_ENTRY_KEYS, "score", *rounded_columns)


def render_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's datatype scores serialized in the string format used for exports."""
    return score_by_datatype(spark, data_dir).select(
        *_ENTRY_KEYS, "raw_datatype_scores"
    )


def top_n_targets(
    spark: SparkSession, data_dir: str, *, size: int = targets.CLASSIFIED_PER_DISEASE
) -> DataFrame:
    """Return the top ``size`` entries per disease by unrounded score."""
    return targets.top_n(_entries(spark, data_dir), size).select(
        *_ENTRY_KEYS, "rank", "target_id", "score"
    )


def score_by_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasource scores for all entries, with no top-N limit."""
    return targets.score_by_datasource(
        _entries(spark, data_dir, *targets.DATASOURCE_DETAILS), *_ENTRY_KEYS
    )


def score_by_datatype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datatype scores for all entries, with no top-N limit."""
    entries = _entries(spark, data_dir, *targets.DATATYPE_DETAILS)
    return stringify_nested_columns(targets.score_by_datatype(entries, *_ENTRY_KEYS))


def sort_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entries within each disease by rounded overall score."""
    return targets.sort_targets(
        score_by_datatype(spark, data_dir).select(
            *_ENTRY_KEYS, "ensembl_id", "score_overall"
        )
    )


def classify_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an evidence category to every entry."""
    return targets.classify_targets(score_by_datasource(spark, data_dir)).select(
        *_ENTRY_KEYS, "target_id", "category"
    )


def count_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top targets per evidence category."""
    return reports.count_categories(
        targets.classified_targets(read_table(spark, data_dir, "association_responses"))
    )


def fill_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial status of each current drug record, defaulting to ``Unknown`` when missing."""
    return drugs.drug_records(
        read_table(spark, data_dir, "drug_responses"), ["trial_status"]
    )


def join_target_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entry to its target's drug records, adding the drug name and trial phase."""
    entries = _entries(spark, data_dir).select("disease_id", "target_id")
    columns = ["drug_name", "trial_phase"]
    joined_df = drugs.join_target_drugs(
        entries, read_table(spark, data_dir, "drug_responses"), columns
    )
    return joined_df.select(*entries.columns, *columns)


def project_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six descriptive columns from the drug records of classified targets."""
    association_responses, drug_responses = load_response_tables(spark, data_dir)
    landscape = drugs.drug_landscape(
        targets.classified_targets(association_responses), drug_responses
    )
    return landscape.drop("disease_id", "target_id")


def _entries(spark: SparkSession, data_dir: str, *detail_fields: str) -> DataFrame:
    return targets.associations(
        read_table(spark, data_dir, "association_responses"), *detail_fields
    )


def _select_per_entry(
    spark: SparkSession, data_dir: str, detail_field: str, *columns: Column
) -> DataFrame:
    return _entries(spark, data_dir, detail_field).select(*_ENTRY_KEYS, *columns)
