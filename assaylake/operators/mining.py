"""Multi-target mining: per-molecule activity profiles across the target panel."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    product,
    rpad,
    size,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
)

from assaylake.distributed.ranking import with_global_rank
from assaylake.distributed.skew import skew_join
from assaylake.functions.potency import ACTIVE, potency_band
from assaylake.functions.rendering import render_labels
from assaylake.operators.reports import union_by_name
from assaylake.runtime import materialize
from assaylake.schemas import deduplicate_column_names

MIN_RECURRENCE = 2
BAND_LETTERS = ("A", "M", "B")
UNTESTED_LETTER = "-"


def _labels_in_panel_order() -> Column:
    """Aggregate a group's distinct labels in panel order. The collected set is bounded by the panel size."""
    entries = sort_array(collect_set(struct("panel_pos", "diana_objetivo")))
    return array_distinct(entries["diana_objetivo"])


def molecule_profiles(silver: DataFrame) -> DataFrame:
    """Return one row per molecule with its row count, labels, mean potency and the name from its first row.

    Rows are ordered by panel position, then activity id, so the result is independent of partitioning and
    arrival order. All aggregates are partially computed before a single shuffle. Supports streaming input.
    """
    first_row = F.min(struct("panel_pos", "activity_id", "nombre"))
    return silver.groupBy("id_farmaco").agg(
        count("*").alias("num_apariciones"),
        _labels_in_panel_order().alias("lista_dianas"),
        avg("pchembl").alias("potencia_media"),
        first_row["nombre"].alias("nombre"),
    )


def build_profiles_in_row_order(silver: DataFrame) -> DataFrame:
    """Build profiles like :func:`molecule_profiles`, ordering rows by ``place`` and skipping null labels and names."""
    name = when(isnotnull("nombre"), struct("place", "nombre"))
    by_label = (
        silver.dropna(subset="id_farmaco")
        .groupBy("id_farmaco", "diana_objetivo")
        .agg(
            count("diana_objetivo").alias("rows"),
            F.min("place").alias("place"),
            F.sum("pchembl").alias("potency"),
            count("pchembl").alias("measured"),
            F.min(name).alias("name"),
        )
    )
    label = when(isnotnull("diana_objetivo"), struct("place", "diana_objetivo"))
    return by_label.groupBy("id_farmaco").agg(
        F.sum("rows").alias("num_apariciones"),
        sort_array(collect_list(label))["diana_objetivo"].alias("lista_dianas"),
        try_divide(F.sum("potency"), F.sum("measured")).alias("potencia_media"),
        F.min("name")["nombre"].alias("nombre"),
    )


def filter_multitarget(
    profiles: DataFrame, by: Literal["rows", "targets"] = "rows"
) -> DataFrame:
    """Keep molecules with multiple ``rows`` (possibly on a single target) or multiple ``targets``."""
    recurrence = {"rows": col("num_apariciones"), "targets": size("lista_dianas")}[by]
    return profiles.filter(recurrence >= MIN_RECURRENCE)


def rank_multitarget(profiles: DataFrame) -> DataFrame:
    """Sort and rank molecules by descending row count, breaking ties by id."""
    return with_global_rank(profiles, [desc("num_apariciones"), "id_farmaco"])


def with_rendered_labels(profiles: DataFrame) -> DataFrame:
    """Format ``lista_dianas`` as a string for export."""
    return profiles.withColumn("lista_dianas", render_labels(col("lista_dianas")))


def find_multitarget_compounds(silver: DataFrame) -> DataFrame:
    """Find compounds measured under multiple labels, both per molecule and with salts grouped by parent."""
    parent_id = coalesce(nullif("parent_molecule_chembl_id", lit("")), "id_farmaco")
    grouping_keys = stack(
        lit(2), lit("molecule"), col("id_farmaco"), lit("parent"), parent_id
    )
    compounds = (
        silver.select("*", grouping_keys.alias("basis", "compound_id"))
        .groupBy("basis", "compound_id")
        .agg(
            size(_labels_in_panel_order()).cast("long").alias("num_dianas"),
            _labels_in_panel_order().alias("lista_dianas"),
            count("*").alias("num_apariciones"),
            count_distinct("id_farmaco").alias("forms"),
            avg("pchembl").alias("potencia_media"),
        )
    )
    return filter_multitarget(compounds, by="targets")


def get_panel_labels(panel: DataFrame) -> list[str]:
    """Return the target labels in panel order."""
    return [row.diana_objetivo for row in panel.orderBy("panel_pos").collect()]


def build_potency_rows(silver: DataFrame, panel: DataFrame) -> DataFrame:
    """Return one sparse row per molecule, with ``cells`` holding its max potency per 1-based panel ``place``."""
    positions = with_global_rank(panel.select("panel_pos"), ["panel_pos"], "place")
    maxima = silver.groupBy("id_farmaco", "panel_pos").agg(
        F.max("pchembl").alias("pchembl")
    )
    cells = sort_array(
        collect_list(struct(col("place").cast("int").alias("place"), "pchembl"))
    )
    return (
        skew_join(maxima, materialize(positions), ["panel_pos"])
        .groupBy("id_farmaco")
        .agg(cells.alias("cells"))
    )


def pivot_potency_matrix(potency_rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot :func:`build_potency_rows` output to one column per label, with null where a molecule is untested."""
    potency_exprs = [
        f"try_element_at(cells, {position})" for position in range(1, len(labels) + 1)
    ]
    matrix = potency_rows.withColumn("cells", map_from_entries("cells")).selectExpr(
        "id_farmaco", *potency_exprs
    )
    return matrix.toDF(*deduplicate_column_names(["id_farmaco", *labels]))


def build_matrix_profiles(potency_rows: DataFrame, width: int) -> DataFrame:
    """Summarize :func:`build_potency_rows` output as one band letter per panel entry, plus the potency range."""

    def append_band_letter(acc: Column, cell: Column) -> Column:
        padded = rpad(acc, cell["place"] - 1, UNTESTED_LETTER)
        return concat(padded, potency_band(cell["pchembl"], BAND_LETTERS))

    return potency_rows.select(
        "id_farmaco",
        rpad(
            aggregate("cells", lit(""), append_band_letter), width, UNTESTED_LETTER
        ).alias("profile"),
        size("cells").alias("tested"),
        array_max("cells.pchembl").alias("best_pchembl"),
        array_min("cells.pchembl").alias("worst_pchembl"),
    )


def build_band_cube(silver: DataFrame) -> DataFrame:
    """Compute row count, molecule count and mean potency by label and band, including all subtotals."""
    per_molecule = silver.groupBy("diana_objetivo", "nivel_potencia", "id_farmaco").agg(
        count("*").alias("rows"), F.sum("pchembl").alias("potency")
    )
    levels = lit(["cell", "target", "band", "all"])
    cube = per_molecule.cube("diana_objetivo", "nivel_potencia").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("rows").alias("total"),
        count_distinct("id_farmaco").alias("molecules"),
        (F.sum("potency") / F.sum("rows")).alias("potencia_media"),
    )
    return cube.select(
        "level",
        "diana_objetivo",
        "nivel_potencia",
        "total",
        "molecules",
        "potencia_media",
    )


def find_frequent_label_sets(
    silver: DataFrame, max_size: int = 4, support_denominator: int = 1000
) -> DataFrame:
    """Mine frequent itemsets of the labels that molecules are active on, with their support and lift.

    An itemset is frequent if it occurs in at least two molecules and at least ``1 / support_denominator`` of all
    active molecules. Molecules with identical hits are collapsed into one weighted pattern. Only frequent itemsets
    are extended, one label at a time (Apriori), which avoids enumerating every subset for promiscuous molecules.
    """
    hits = silver.filter(col("pchembl") >= ACTIVE).groupBy("id_farmaco")
    labels = hits.agg(sort_array(collect_set("diana_objetivo")).alias("rest"))
    patterns = materialize(labels.groupBy("rest").agg(count("*").alias("weight")))
    total = patterns.agg(F.sum("weight")).first()[0] or 1
    is_frequent = (col("molecules") >= MIN_RECURRENCE) & (
        col("molecules") * support_denominator >= total
    )

    candidates = patterns.withColumn("labels", array().cast("array<string>"))
    levels = []
    for _ in range(max_size):
        if levels:
            candidates = skew_join(
                candidates, levels[-1].select("labels"), ["labels"], "semi"
            )
        candidates = candidates.select(
            "*", posexplode("rest").alias("place", "label")
        ).select(
            array_append("labels", col("label")).alias("labels"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "weight",
        )
        itemset_counts = candidates.groupBy("labels").agg(
            F.sum("weight").alias("molecules")
        )
        levels.append(materialize(itemset_counts.filter(is_frequent)))

    support = col("molecules") / total
    label_support = levels[0].select(
        get("labels", 0).alias("label"), support.alias("single_support")
    )
    return (
        union_by_name(levels[1:])
        .withColumn("label", explode("labels"))
        .join(label_support, "label")
        .groupBy("labels", "molecules")
        .agg(product("single_support").alias("expected"))
        .select(
            array_join("labels", "|").alias("target_set"),
            size("labels").alias("set_size"),
            "molecules",
            support.alias("support"),
            (support / col("expected")).alias("lift"),
        )
    )
