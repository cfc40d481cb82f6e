"""Explode, rank, score and classify the targets associated with each disease.

Selecting the latest response per disease takes one shuffle. Every later window is scoped to that response,
so it needs no further shuffle and its size is bounded by the entries in one response body.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    desc_nulls_last,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from assaylake.distributed.ranking import first_per_group, top_per_group
from assaylake.functions.numbers import round_half_even
from assaylake.functions.scores import (
    first_class,
    max_score,
    score_or_zero,
    scores_to_map,
)
from assaylake.runtime import broadcast_if_small
from assaylake.sources.responses import (
    ASSOCIATIONS,
    OK,
    RECENCY,
    get_latest_per_key,
    newest_first,
    parse_ok_responses,
    parse_responses,
    explode_entries,
)

CLASSIFIED_PER_DISEASE = 50
EXPORTED_PER_DISEASE = 100
PANEL_EVIDENCE_DEPTH = 25

# Evidence categories, in order of precedence.
GENETIC = "🟢 High Genetic Support (Emerging)"
CLINICAL = "🔴 Clinically Exploited (Low Genetics)"
LITERATURE = "🟡 Literature-Driven Target"
UNDER_INVESTIGATION = "⚪ Under Investigation"

# Entry fields that must be parsed for scoring in each vocabulary.
DATASOURCE_DETAILS = ("symbol", "name", "classes", "datasource")
DATATYPE_DETAILS = ("symbol", "name", "datatype")

VOCABULARIES = ("datasource", "datatype")
DATATYPES = (
    "genetic_association",
    "genetic_literature",
    "known_drug",
    "literature",
    "affected_pathway",
    "rna_expression",
    "animal_model",
)


@dataclass(frozen=True)
class Scoring:
    """Scoring configuration for a vocabulary: the evidence ids for each aspect and the rounding precision."""

    vocabulary: str
    aspects: Mapping[str, tuple[str, ...]]
    digits: int


BY_DATASOURCE = Scoring(
    "datasource",
    {
        "genetic": ("ot_genetics_portal", "gene_burden"),
        "clinical": ("known_drug",),
        "literature": ("europepmc",),
    },
    digits=3,
)
BY_DATATYPE = Scoring(
    "datatype",
    {
        "genetic": ("genetic_association",),
        "clinical": ("known_drug",),
        "literature": ("literature",),
    },
    digits=4,
)


@dataclass(frozen=True)
class Thresholds:
    """Score thresholds for assigning evidence categories."""

    genetic: float = 0.3
    clinical: float = 0.4
    low_genetic: float = 0.1
    literature: float = 0.4


THRESHOLDS = Thresholds()


def get_latest_association_lists(
    responses: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the latest ok response for each disease that has one, with its parsed ``entries``."""
    return get_latest_per_key(parse_ok_responses(responses, ASSOCIATIONS, columns))


def explode_disease_entries(
    parsed: DataFrame, columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Explode parsed association responses into one row per entry, with the request key as ``disease_id``."""
    renamed = parsed.withColumnsRenamed(
        {"request_key": "disease_id", "root_name": "disease_name"}
    )
    return explode_entries(renamed, ASSOCIATIONS, columns, keep_empty)


def associations(responses: DataFrame, *detail_columns: str) -> DataFrame:
    """Return the entries of each disease's latest ok response, with ``target_id``, ``score`` and ``detail_columns``.

    Valid detail columns are ``symbol``, ``name``, ``classes``, ``datasource`` and ``datatype``.
    """
    columns = ["target_id", "score", *detail_columns]
    return explode_disease_entries(
        get_latest_association_lists(responses, columns), columns
    )


def associations_or_status(responses: DataFrame, *detail_columns: str) -> DataFrame:
    """Like :func:`associations`, but keep one row with the latest ``status`` for diseases with no ok response.

    This yields both the result and the diseases missing from it in a single pass over the response bodies.
    """
    columns = ["target_id", "score", *detail_columns]
    is_ok = col("status") == OK
    parsed = parse_responses(responses, ASSOCIATIONS, columns).select(
        "request_key", *RECENCY, "status", "entries"
    )
    preferred = first_per_group(
        parsed, ["request_key"], [is_ok.desc(), *newest_first()]
    )
    return explode_disease_entries(preferred, columns, keep_empty=True).filter(
        ~is_ok | isnotnull("pos")
    )


def links(responses: DataFrame, *detail_columns: str) -> DataFrame:
    """Deduplicate scored associations by disease and target, keeping the highest score, then earliest position."""
    scored = associations(responses, *detail_columns).filter(
        isnotnull("target_id") & isnotnull("score")
    )
    return first_per_group(scored, ["disease_id", "target_id"], [desc("score"), "pos"])


def top_n(entries: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` entries per response, ranked by unrounded score (nulls last), then by list position."""
    return top_per_group(
        entries, ["disease_id", "response_id"], [desc_nulls_last("score"), "pos"], n
    )


def best_entries(entries: Column, n: int) -> Column:
    """Filter an array to the entries :func:`top_n` keeps, preserving order. For streams, which lack ranking windows."""
    sort_keys = transform(
        entries,
        lambda entry, pos: struct(
            coalesce(-entry["score"], lit(math.inf)), pos.alias("pos")
        ),
    )
    top_indices = sort_array(F.slice(sort_array(sort_keys), 1, n)["pos"])
    return when(size(entries) <= n, entries).otherwise(
        transform(top_indices, lambda pos: get(entries, pos))
    )


def with_scores(entries: DataFrame, scoring: Scoring, name_template: str) -> DataFrame:
    """Add the rounded overall and per-aspect scores, in columns named with ``name_template``."""
    raw_scores = {name_template.format("overall"): col("score")}
    for aspect, evidence_ids in scoring.aspects.items():
        raw_scores[name_template.format(aspect)] = max_score(
            col(scoring.vocabulary), evidence_ids
        )
    rounded_scores = {
        column: round_half_even(col(column), scoring.digits) for column in raw_scores
    }
    return entries.withColumns(raw_scores).withColumns(rounded_scores)


def evidence_category(
    name_template: str, thresholds: Thresholds = THRESHOLDS
) -> Column:
    """Return the first matching evidence category, based on the score columns named with ``name_template``."""
    genetic, clinical, literature = (
        col(name_template.format(a)) for a in ("genetic", "clinical", "literature")
    )
    return (
        when(genetic > thresholds.genetic, GENETIC)
        .when(
            (clinical > thresholds.clinical) & (genetic < thresholds.low_genetic),
            CLINICAL,
        )
        .when(literature > thresholds.literature, LITERATURE)
        .otherwise(UNDER_INVESTIGATION)
    )


def score_by_datasource(entries: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, then each entry's target, first class and four datasource scores."""
    score_columns = [
        f"{aspect}_score" for aspect in ("overall", *BY_DATASOURCE.aspects)
    ]
    target_class = first_class(col("classes")).alias("target_class")
    scored = with_scores(entries, BY_DATASOURCE, "{}_score")
    return scored.select(
        *keep, "target_id", "symbol", "name", target_class, *score_columns
    )


def score_by_datatype(entries: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, then each entry's gene, four datatype scores and full unrounded score map."""
    return with_scores(entries, BY_DATATYPE, "score_{}").select(
        *keep,
        col("target_id").alias("ensembl_id"),
        col("symbol").alias("gene_symbol"),
        col("name").alias("gene_name"),
        *[f"score_{aspect}" for aspect in ("overall", *BY_DATATYPE.aspects)],
        coalesce(scores_to_map(col("datatype")), create_map()).alias(
            "raw_datatype_scores"
        ),
    )


def classify_targets(
    scored: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Add ``category`` to targets scored by datasource, using rounded scores to match the published values."""
    return scored.withColumn("category", evidence_category("{}_score", thresholds))


def classify_top(
    entries: DataFrame,
    n: int = CLASSIFIED_PER_DISEASE,
    keep: Sequence[str] = (),
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Score each disease's top ``n`` entries by datasource and classify them."""
    return classify_targets(
        score_by_datasource(top_n(entries, n), "disease_id", "rank", *keep), thresholds
    )


def classified_targets(responses: DataFrame) -> DataFrame:
    """Return the classified top targets from each disease's latest ok response."""
    return classify_top(associations(responses, *DATASOURCE_DETAILS))


def sort_targets(scored: DataFrame) -> DataFrame:
    """Replace ``pos`` with a per-disease ``rank``, ordered by rounded overall score, then list position."""
    window = Window.partitionBy("disease_id").orderBy(
        desc_nulls_last("score_overall"), "pos"
    )
    return scored.withColumn("pos", row_number().over(window)).withColumnRenamed(
        "pos", "rank"
    )


def top_targets(
    entries: DataFrame, n: int = EXPORTED_PER_DISEASE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each disease's top ``n`` targets, scored by datatype and ranked."""
    return sort_targets(
        score_by_datatype(top_n(entries, n), "disease_id", "pos", *keep)
    )


def unpivot_vocabularies(entries: DataFrame) -> DataFrame:
    """Unpivot each entry into two rows, one per ``vocabulary``, with its ``scores`` as a map."""
    id_columns = [column for column in entries.columns if column not in VOCABULARIES]
    unpivoted = entries.unpivot(id_columns, list(VOCABULARIES), "vocabulary", "scores")
    return unpivoted.withColumn("scores", scores_to_map(col("scores")))


def explode_evidence_scores(entries: DataFrame) -> DataFrame:
    """Return one row per entry, vocabulary and evidence id, keeping the last score for duplicate ids."""
    evidence_columns = posexplode_outer("scores").alias(
        "evidence_pos", "evidence_id", "score"
    )
    exploded = unpivot_vocabularies(entries).select(
        "disease_id", "pos", "vocabulary", "target_id", evidence_columns
    )
    return exploded.dropna(subset="evidence_id").select(
        "disease_id",
        "pos",
        "vocabulary",
        "evidence_id",
        "target_id",
        "evidence_pos",
        "score",
    )


def get_panel_scores(
    responses: DataFrame, gene_panel: DataFrame, n: int = PANEL_EVIDENCE_DEPTH
) -> DataFrame:
    """Return each panel gene's score for every disease with an ok response, or 0 if outside the top ``n`` entries."""
    columns = ["target_id", "score"]
    ranked = top_n(
        explode_disease_entries(
            get_latest_association_lists(responses, columns), columns, keep_empty=True
        ),
        n,
    )
    # Sort ascending so that the last score of a duplicate target is its highest.
    sorted_scores = sort_array(
        collect_list(struct("score", col("target_id").alias("id")))
    )
    return (
        ranked.groupBy("disease_id")
        .agg(sorted_scores.alias("scores"))
        .join(broadcast_if_small(gene_panel))
        .withColumn("score", score_or_zero(col("scores"), col("ensembl_id")))
        .withColumn(
            "score_open_targets", round_half_even(col("score"), BY_DATATYPE.digits)
        )
        .select("disease_id", "diana_objetivo", "ensembl_id", "score_open_targets")
    )


def get_all_association_lists(responses: DataFrame) -> DataFrame:
    """Return all ok association responses, deduplicated by id, with each entry's target and score."""
    ok_responses = parse_ok_responses(responses, ASSOCIATIONS, ["target_id", "score"])
    return ok_responses.dropDuplicates(["response_id"])


def compute_rank_changes(
    responses: DataFrame, n: int = EXPORTED_PER_DISEASE
) -> DataFrame:
    """Compare the ranks of the top ``n`` targets between each disease's two latest ok responses."""
    latest_two = top_per_group(
        get_all_association_lists(responses), ["request_key"], newest_first(), 2, "age"
    )
    with_counts = latest_two.withColumn(
        "fetches", count("*").over(Window.partitionBy("request_key"))
    )
    ranked = top_n(
        explode_disease_entries(
            with_counts.filter(col("fetches") == 2), ["target_id", "score"]
        ),
        n,
    )

    def get_value_at_age(age: int, column: str) -> Column:
        return when(col("age") == age, col(column))

    old_rank = col("old_rank")
    new_rank = col("new_rank")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    # For a duplicate target, the minimum rank and maximum score come from the same entry.
    grouped = ranked.dropna(subset="target_id").groupBy("disease_id", "target_id")
    return grouped.agg(
        F.min(get_value_at_age(2, "rank")).alias("old_rank"),
        F.min(get_value_at_age(1, "rank")).alias("new_rank"),
        F.max(get_value_at_age(2, "score")).alias("old_score"),
        F.max(get_value_at_age(1, "score")).alias("new_score"),
    ).withColumn("movement", movement)
