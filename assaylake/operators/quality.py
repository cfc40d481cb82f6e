"""Data quality checks for activity records: curation, unit validation, profiling and audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    isnull,
    length,
    lit,
    log10,
    lower,
    map_from_arrays,
    median,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from assaylake.distributed.skew import (
    detect_hot_keys,
    with_group_stats,
    with_median_input,
)
from assaylake.functions.numbers import plain_number
from assaylake.functions.potency import TENFOLD_LOG_DIFF, log_difference
from assaylake.functions.text import blank_to_null, is_non_empty
from assaylake.operators import genes
from assaylake.operators.silver import (
    UNKNOWN_YEAR,
    deduplicate_measurements,
    filter_activities,
)
from assaylake.runtime import broadcast_if_small

NANOMOLAR_PER_UNIT = {"M": 1e9, "mM": 1e6, "uM": 1e3, "nM": 1.0, "pM": 1e-3}
POTENCY_TOLERANCE = 0.015
MIN_REPLICATES = 3

_PAIR_KEYS = ["id_farmaco", "target_chembl_id"]


def _is_exact() -> Column:
    return col("standard_relation").eqNullSafe("=")


def _is_flagged_duplicate() -> Column:
    return col("potential_duplicate").eqNullSafe(1)


def _has_validity_comment() -> Column:
    return is_non_empty(col("data_validity_comment"))


def curate_potencies(measurements: DataFrame) -> DataFrame:
    """Aggregate potency per molecule and target, excluding censored, suspect, duplicate and mutant measurements."""
    is_mutant = is_non_empty(col("assay_variant_mutation"))
    is_trusted = (
        _is_exact() & ~_has_validity_comment() & ~_is_flagged_duplicate() & ~is_mutant
    )
    rows = deduplicate_measurements(
        measurements,
        when(is_trusted, col("pchembl")).alias("potency"),
        when(is_trusted, blank_to_null(col("document_chembl_id"))).alias("document"),
    )
    curated = (
        with_median_input(rows, _PAIR_KEYS, col("potency"))
        .groupBy(*_PAIR_KEYS)
        .agg(
            count("potency").alias("trusted"),
            count_if(isnull("potency")).alias("screened_out"),
            median("median_input").alias("median_pchembl"),
            F.min("potency").alias("min_pchembl"),
            F.max("potency").alias("max_pchembl"),
            count_distinct("document").alias("documents"),
        )
    )
    return curated.filter(col("trusted") > 0)


def normalize_units(activities: DataFrame) -> DataFrame:
    """Convert molar IC50 values to nM and check the stated pChEMBL against the converted value."""
    factors = map_from_arrays(
        lit(list(NANOMOLAR_PER_UNIT)), lit(list(NANOMOLAR_PER_UNIT.values()))
    )
    value = plain_number(col("standard_value"))
    molar = filter_activities(activities, units=None).filter(
        col("standard_units").isin(*NANOMOLAR_PER_UNIT)
    )
    records = molar.filter(value > 0).select(
        "activity_id",
        "standard_units",
        (value * factors[col("standard_units")]).alias("ic50_nm"),
        plain_number(col("pchembl_value")).alias("stated_pchembl"),
    )
    error = F.abs(col("stated_pchembl") - (9 - log10("ic50_nm")))
    verdict = when(isnull("stated_pchembl"), "missing").when(
        error <= POTENCY_TOLERANCE, "agrees"
    )
    return records.distinct().withColumn("verdict", verdict.otherwise("conflicts"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and max length per column and struct field in a single scan."""
    paths = []
    for field in df.schema:
        is_struct = isinstance(field.dataType, StructType)
        paths += (
            [f"{field.name}.{name}" for name in field.dataType.names]
            if is_struct
            else [field.name]
        )
    unpivoted = df.select(
        posexplode(array(*[col(path).cast("string") for path in paths])).alias(
            "id", "value"
        )
    )
    value, row_count = col("value"), col("count")
    profiles = (
        unpivoted.groupBy("id", "value")
        .count()
        .groupBy("id")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(when(value == "", row_count)).alias("empty_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
    column_names = df.sparkSession.range(1).select(
        posexplode(lit(paths)).alias("id", "column_name")
    )
    count_cols = ["total_rows", "null_rows", "empty_rows", "distinct_values"]
    return column_names.join(profiles, "id", "left").drop("id").fillna(0, count_cols)


def audit_panel(
    panel: DataFrame, dictionary: DataFrame, activities: DataFrame
) -> DataFrame:
    """Validate each panel id against the dictionary, adding a suggested id and the most common reported name."""
    name_counts = (
        activities.join(
            broadcast_if_small(panel.select("target_chembl_id")),
            "target_chembl_id",
            "semi",
        )
        .groupBy(
            "target_chembl_id", blank_to_null(col("target_pref_name")).alias("name")
        )
        .agg(count_distinct("activity_id").alias("named"))
    )
    most_common_name = F.min(when(isnotnull("name"), struct(-col("named"), "name")))[
        "name"
    ]
    reported = name_counts.groupBy("target_chembl_id").agg(
        F.sum("named").alias("records"), most_common_name.alias("reported_name")
    )
    gene_targets = genes.get_gene_targets(dictionary)
    known_targets = gene_targets.groupBy("target_chembl_id").agg(
        lit("mismatch").alias("listed")
    )
    suggested = genes.build_gene_index(dictionary).select(
        "gene", col("target_chembl_id").alias("suggested_id")
    )
    return (
        panel.withColumn("gene", lower("diana_objetivo"))
        .join(
            gene_targets.withColumn("confirmed", lit("confirmed")),
            ["target_chembl_id", "gene"],
            "left",
        )
        .join(known_targets, "target_chembl_id", "left")
        .join(suggested, "gene", "left")
        .join(reported, "target_chembl_id", "left")
        .withColumn("status", coalesce("confirmed", "listed", lit("unlisted")))
        .select(
            "diana_objetivo",
            "target_chembl_id",
            "status",
            "suggested_id",
            "records",
            "reported_name",
        )
        .fillna(0)
    )


def repeated_citations(measurements: DataFrame) -> DataFrame:
    """Find exact measurements whose molecule, target and value were first published in another document."""
    cited = measurements.filter(_is_exact() & is_non_empty(col("document_chembl_id")))
    rows = deduplicate_measurements(
        cited,
        "ic50_nm",
        "anio",
        "document_chembl_id",
        _is_flagged_duplicate().alias("flagged"),
    )
    earliest = F.min(
        struct(col("anio") == UNKNOWN_YEAR, "anio", "activity_id", "document_chembl_id")
    )
    return (
        with_group_stats(rows, [*_PAIR_KEYS, "ic50_nm"], original=earliest)
        .filter(col("document_chembl_id") != col("original.document_chembl_id"))
        .withColumn("original_activity_id", col("original.activity_id"))
        .select(
            "activity_id", *_PAIR_KEYS, "ic50_nm", "original_activity_id", "flagged"
        )
    )


def replicate_outliers(measurements: DataFrame) -> DataFrame:
    """Find measurements that deviate at least tenfold from the replicate median for their molecule and target."""
    rows, hot_keys = detect_hot_keys(deduplicate_measurements(measurements), _PAIR_KEYS)
    with_replicate_stats = hot_keys.with_stats(
        hot_keys.with_median_input(rows, col("pchembl")),
        replicates=count("*"),
        median_pchembl=median("median_input"),
    )
    return (
        with_replicate_stats.filter(col("replicates") >= MIN_REPLICATES)
        .withColumn("deviation", log_difference(col("pchembl"), col("median_pchembl")))
        .filter(F.abs("deviation") >= TENFOLD_LOG_DIFF)
        .select(
            "activity_id",
            *_PAIR_KEYS,
            "pchembl",
            "replicates",
            "median_pchembl",
            "deviation",
        )
    )


def summarize_source_quality(activities: DataFrame) -> DataFrame:
    """Count duplicate, censored, suspect and incomplete records per journal, per depositing source and overall."""
    checks = {
        "censored": col("standard_relation") != "=",
        "doubted": _has_validity_comment(),
        "flagged_duplicates": _is_flagged_duplicate(),
        "without_pchembl": ~is_non_empty(col("pchembl_value")),
    }
    source_keys = ["src_id", "document_journal"]
    records = activities.groupBy(
        "activity_id",
        *source_keys,
        *[check.alias(name) for name, check in checks.items()],
    )
    journal_counts = (
        records.agg(count("*").alias("deliveries"))
        .groupBy(*source_keys)
        .agg(
            count("*").alias("records"),
            F.sum(col("deliveries") - 1).alias("redelivered"),
            *[count_if(name).alias(name) for name in checks],
        )
    )
    count_cols = ["records", "redelivered", *checks]
    sums = [zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    level = (
        when(grouping("document_journal") == 0, "journal")
        .otherwise("source")
        .alias("level")
    )
    subtotals = journal_counts.groupingSets(
        [source_keys, source_keys[:1]], *source_keys
    ).agg(level, *sums)
    total = journal_counts.agg(lit("all").alias("level"), *sums)
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "level", *source_keys, *count_cols
    )
