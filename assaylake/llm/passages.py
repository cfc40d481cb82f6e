"""Substring deduplication: find and remove passages that are near-duplicates of a passage in an earlier document.

1. For each of several hash functions, a text's passages are grouped by min-hash into compact windows.
2. Each window is linked to the first window with the same min-hash. A passage shared by a million documents therefore
   produces a million links rather than a quadratic number.
3. That first occurrence may have little else in common, and must not mask a true source. Each window is therefore also
   linked to the first window with the same words before its shingle, the first with the same words after it, and the
   first with each of its *frames*: word sequences long enough that sharing one guarantees a match. Exact duplicates
   are never missed.
4. Each link votes for an interval of passages. The intervals of a document pair are merged across hash functions, and
   become a candidate where enough of them overlap.
5. Candidates are verified against the words of both documents.
6. A near-duplicate may match none of the first occurrences. An unmatched passage that shares enough min-hashes is
   compared with progressively more earlier occurrences of its rarest shingles, until one matches or none remain.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from assaylake.distributed.bloom import bloom_semi_join
from assaylake.distributed.ranking import top_per_group
from assaylake.distributed.skew import skew_join
from assaylake.llm import passage_matching, passage_probes
from assaylake.llm.corpus import deduplicate_by_doc_id, deterministic_uniform
from assaylake.llm.passage_matching import BLOCK_WORDS, CODE_BYTES, PassageRules
from assaylake.llm.texts import map_texts, small_arrow_batches, sanitize_text
from assaylake.runtime import input_bytes, materialize, shuffle_partitions

# Hot min-hash detection samples about this many documents per shuffle partition.
_SAMPLED_DOCUMENTS = 20
# An unmatched passage is first paired with about this many occurrences of a shingle; each round scales that by this factor.
_CANDIDATE_GROWTH_FACTOR = 12
# Probe join batch size: one probe-occurrence pair per this many bytes of encoded text, subject to a minimum.
_BYTES_PER_MEETING = 200
_MIN_MEETINGS_AT_ONCE = 1_000_000


def find_duplicate_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row for each span that is a near-duplicate of a span in a document with a smaller id.

    A span runs from ``start_word`` to ``end_word`` in ``doc_id``, and from ``source_start`` to ``source_end`` in
    ``source_doc_id``. Words are case-insensitive runs of letters and digits; offsets are 0-based and end-exclusive.
    A span is a union of matching passages with differing words trimmed from its ends, and ``similarity`` is the mean
    over those passages. Spans with different sources may overlap.

    Null, empty and short texts produce no spans, nor do rows without an id. For duplicate ids, the maximum text is
    used. Repeats within a single document are not reported. Other columns are ignored, and the input may be empty.
    """
    texts = deduplicate_by_doc_id(docs)
    with small_arrow_batches(docs.sparkSession):
        links = _links(texts, rules)
        has_earlier_source = col("source.doc_id") < col("doc_id")
        _, first, last = _unpack_window_positions("at")
        window = struct(
            first.alias("first"),
            last.alias("last"),
            has_earlier_source.alias("preceded"),
        )
        shared_windows = (
            links.filter("by_min_hash")
            .groupBy("doc_id")
            .agg(collect_list(window).alias("windows"))
        )
        blocks = map_texts(passage_matching.code_blocks, "array<binary>").alias(
            "blocks"
        )
        coded = materialize(
            texts.join(shared_windows.hint("shuffle_hash"), "doc_id").select(
                "doc_id", "windows", blocks
            )
        )
        matches = materialize(
            _verified(
                materialize(
                    _find_candidate_spans(links.filter(has_earlier_source), rules)
                ),
                coded,
                rules,
            )
        )
        extra_matches = list(_iter_remaining_matches(matches, coded, rules))
        return (
            materialize(_merge_matches(matches, extra_matches))
            if extra_matches
            else matches
        ).drop("first", "last")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_passages` from ``text``, leaving each in its first document only.

    All rows and other columns are preserved. Characters between a removed passage and the next word are also removed.
    Rows with the same id have the same word positions removed, where those positions exist.
    """
    spans_by_doc = passages.groupBy("doc_id").agg(
        collect_set(struct("start_word", "end_word")).alias("cuts")
    )
    joined = docs.select("doc_id", "text", struct("*").alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )
    deduplicated_text = arrow_udf(passage_matching.without_words, "string")(
        sanitize_text(), "cuts"
    )
    text = when(isnotnull("text") & isnotnull("cuts"), deduplicated_text).otherwise(
        col("text")
    )
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _links(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Link each window (``doc_id``, ``at``) to the earliest ``source`` of each of its keys, flagging frame keys.

    A window that shares its min-hash with another document has one ``by_min_hash`` row, even if it is itself the first
    occurrence.

    This is the only shuffle of all windows. Windows with a hot min-hash are salted to avoid skew, and their sources are
    resolved afterwards by an aggregation with a map-side combine.
    """
    windows = inline(
        map_texts(
            partial(passage_matching.windows, rules=rules),
            passage_matching.WINDOWS_SCHEMA,
        )
    )
    tagged = texts.select("doc_id", windows).join(
        broadcast(_detect_hot_min_hashes(texts, windows)), "min_hash", "left"
    )
    is_hot = isnotnull("hot")
    earliest = F.min(struct("doc_id", "at"))
    # Salted windows keep their min-hash in a column that is null for all other windows, to keep those rows small.
    bucket = when(is_hot, xxhash64("doc_id", "at")).otherwise(col("min_hash"))
    bucketed = tagged.withColumn("bucket", bucket).drop("min_hash")
    by_bucket = Window.partitionBy("bucket")
    with_shared_flag = bucketed.withColumn(
        "shared", F.min("doc_id").over(by_bucket) < F.max("doc_id").over(by_bucket)
    )

    contexts = array(
        lit(None), shiftright("contexts", 32), col("contexts").bitwiseAND(0xFFFFFFFF)
    )
    keys = posexplode(concat(contexts, coalesce("frames", array()))).alias(
        "kind", "context"
    )
    kind = least("kind", size(contexts))
    keyed = (
        with_shared_flag.filter(is_hot | col("shared"))
        .select("*", keys)
        .withColumns(
            {"key": xxhash64("hot", kind, "context"), "framed": kind == size(contexts)}
        )
        .withColumn(
            "source", when(~is_hot, earliest.over(Window.partitionBy("bucket", "key")))
        )
    )
    by_min_hash = col("kind") == 0
    link_cols = ["doc_id", "at", "source", "framed", "by_min_hash"]
    links = materialize(
        keyed.filter(is_hot | by_min_hash | (col("source.doc_id") < col("doc_id")))
        .groupBy(
            "bucket",
            "doc_id",
            "at",
            "source",
            when(is_hot, col("key")).alias("hot_key"),
        )
        .agg(
            bool_or("framed").alias("framed"), bool_or(by_min_hash).alias("by_min_hash")
        )
        .select(*link_cols, "hot_key")
    )

    hot_links = links.filter(isnotnull("hot_key")).drop("source")
    hot_sources = hot_links.groupBy("hot_key").agg(
        earliest.alias("source"), F.max("doc_id").alias("latest")
    )
    hot_links = skew_join(
        hot_links,
        materialize(hot_sources.filter(col("source.doc_id") < col("latest"))),
        ["hot_key"],
    )
    return (
        links.filter(isnull("hot_key"))
        .select(*link_cols)
        .unionByName(hot_links.select(*link_cols))
    )


def _detect_hot_min_hashes(texts: DataFrame, windows: Column) -> DataFrame:
    """Return the min-hashes estimated to exceed half a partition's share of the windows (at most two per partition).

    The sampled estimate affects only the query plan, never the result.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    sample = texts.filter(
        deterministic_uniform("doc_id") * texts.count()
        < _SAMPLED_DOCUMENTS * num_partitions
    )
    counts = materialize(sample.select(windows).groupBy("min_hash").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot_hashes = counts.filter(col("count") * 2 * num_partitions > total)
    return materialize(hot_hashes.select("min_hash", col("min_hash").alias("hot")))


def _find_candidate_spans(links: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the ranges of passage starts supported by enough links of one alignment, with their ``length`` in words.

    Intervals from one hash function never overlap, so the overlap depth is the number of agreeing hash functions.
    A shared frame is sufficient on its own.
    """
    (center, first, last), (source_center, source_first, source_last) = (
        _unpack_window_positions("at"),
        _unpack_window_positions("source.at"),
    )
    shift = center - source_center
    shares_frame = col("framed")
    intervals = links.select(
        "doc_id",
        col("source.doc_id").alias("source_doc_id"),
        shift.alias("shift"),
        greatest(first, when(~shares_frame, source_first + shift)).alias("first"),
        least(last, when(~shares_frame, source_last + shift)).alias("last"),
        when(shares_frame, rules.min_hashes).otherwise(1).alias("votes"),
    ).filter(col("first") <= col("last"))
    return _merge_candidate_intervals(intervals, rules)


def _merge_candidate_intervals(intervals: DataFrame, rules: PassageRules) -> DataFrame:
    """Merge the intervals of each alignment, and keep the spans whose overlapping votes reach ``min_hashes``."""
    alignment_cols = ["doc_id", "source_doc_id", "shift"]
    sweep_window = Window.partitionBy(*alignment_cols).orderBy("place", "step")
    starts_new_span = col("place") - lag("place").over(sweep_window) > rules.min_words
    return (
        intervals.repartition("doc_id")
        .selectExpr(
            *alignment_cols, "stack(2, first, votes, last + 1, -votes) AS (place, step)"
        )
        .withColumns(
            {"agreeing": F.sum("step").over(sweep_window), "opens": starts_new_span}
        )
        .withColumn("stretch", count_if("opens").over(sweep_window))
        .groupBy(*alignment_cols, "stretch")
        .agg(
            F.min("place").alias("start"),
            F.max("place").alias("beyond"),
            F.max("agreeing").alias("agreeing"),
        )
        .filter(col("agreeing") >= rules.min_hashes)
        .select(
            *alignment_cols,
            "start",
            (col("beyond") - col("start") + rules.min_words - 1).alias("length"),
        )
    )


def _unpack_window_positions(at: str) -> tuple[Column, Column, Column]:
    """Unpack the position of a window's shingle and the start positions of its first and last passages."""
    center = shiftright(at, 32)
    return (
        center,
        center - shiftright(at, 16).bitwiseAND(0xFFFF),
        center - col(at).bitwiseAND(0xFFFF),
    )


def _iter_remaining_matches(
    initial_matches: DataFrame, coded: DataFrame, rules: PassageRules
) -> Iterator[DataFrame]:
    """Yield matches for the passages not covered by ``initial_matches``, one DataFrame per round.

    Each occurrence of a probe is assigned to a round by a hash of its document id. A passage is dropped once it is
    matched, which avoids an all-pairs comparison within a cluster of near-duplicates. When every occurrence is known
    to match, only the earliest positions are tried. A round's join output can still exceed the size of the texts, so
    its documents are processed in batches that keep each shuffle within that size.
    """
    probes, shingles = _build_probe_tables(initial_matches, coded, rules)
    probe_keys = materialize(probes.select("shingle", "holders").distinct())
    occurrences = materialize(
        bloom_semi_join(shingles, probe_keys, ["shingle"]).join(probe_keys, "shingle")
    )
    is_filled = col("anchor") == passage_probes.FILLED
    earliest_filled = top_per_group(
        occurrences.filter(is_filled), ["shingle"], ["doc_id", "place"], 2 * rules.width
    ).drop("rank")
    rank = (
        when(is_filled, 0)
        .otherwise(deterministic_uniform("doc_id") * col("holders"))
        .alias("rank")
    )
    sources = occurrences.filter(~is_filled).unionByName(materialize(earliest_filled))
    sources = sources.select(
        "shingle",
        col("doc_id").alias("source_doc_id"),
        col("place").alias("there"),
        rank,
    )
    rank_start, rank_end = 0, _CANDIDATE_GROWTH_FACTOR
    batch_size = max(input_bytes(coded) // _BYTES_PER_MEETING, _MIN_MEETINGS_AT_ONCE)
    while not probes.isEmpty():
        round_sources = sources.filter(
            (col("rank") >= rank_start) & (col("rank") < rank_end)
        )
        bounds = array_min("starts").alias("first"), array_max("starts").alias("last")
        pairs = skew_join(
            probes.select("doc_id", "shingle", "place", *bounds),
            round_sources,
            ["shingle"],
        )
        intervals = pairs.filter(col("source_doc_id") < col("doc_id")).withColumns(
            {"shift": col("place") - col("there"), "votes": lit(rules.min_hashes)}
        )
        num_batches = (
            materialize(intervals.groupBy().count()).first()[0] // batch_size + 1
        )
        batches = [
            intervals.filter(pmod(xxhash64("doc_id"), lit(num_batches)) == i)
            for i in range(num_batches)
        ]
        matches = reduce(
            DataFrame.unionByName,
            [_find_earliest_matches(batch, coded, rules) for batch in batches],
        )
        yield matches

        unmatched_starts = expr(
            "filter(starts, at -> exists(settled, s -> at BETWEEN s.first AND s.last) IS NOT TRUE)"
        )
        remaining = probes.filter(col("holders") >= rank_end).join(
            _collect_matched_ranges(matches), "doc_id", "left"
        )
        probes = materialize(
            remaining.withColumn("starts", unmatched_starts)
            .drop("settled")
            .filter(size("starts") > 0)
        )
        rank_start = rank_end
        rank_end = rank_end * _CANDIDATE_GROWTH_FACTOR


def _find_earliest_matches(
    intervals: DataFrame, coded: DataFrame, rules: PassageRules
) -> DataFrame:
    """Verify the candidate intervals, and materialize each match with its earliest source."""
    matches = _verified(
        materialize(_merge_candidate_intervals(intervals, rules)), coded, rules
    )
    earliest = matches.groupBy("doc_id", "first", "last").agg(
        F.min(struct(*matches.columns)).alias("match")
    )
    return materialize(earliest.select("match.*"))


def _merge_matches(
    initial_matches: DataFrame, extra_matches: list[DataFrame]
) -> DataFrame:
    """Union ``initial_matches`` with ``extra_matches``, dropping extra spans that are contained in another span."""
    tagged_extras = [
        matches.withColumn("added", lit(True)) for matches in extra_matches
    ]
    spans = reduce(
        DataFrame.unionByName,
        tagged_extras,
        initial_matches.withColumn("added", lit(False)),
    )
    span_window = Window.partitionBy("doc_id").orderBy(
        "start_word", desc("end_word"), "added", *initial_matches.columns[1:]
    )
    prev_max_end = F.max("end_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("extends", col("end_word") > zeroifnull(prev_max_end))
    return flagged.filter(~col("added") | col("extends")).select(
        *initial_matches.columns
    )


def _collect_matched_ranges(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc_id").agg(
        collect_set(struct("first", "last")).alias("settled")
    )


def _build_probe_tables(
    matches: DataFrame, coded: DataFrame, rules: PassageRules
) -> tuple[DataFrame, DataFrame]:
    """Return the probes of the unmatched passages, and the shingles of all their potential source passages."""

    @arrow_udf(passage_probes.SHINGLES_SCHEMA)
    def find_shared_shingles_udf(
        blocks: pa.Array, windows: pa.Array, matched: pa.Array
    ) -> pa.Array:
        return passage_probes.find_shared_shingles(blocks, windows, matched, rules)

    @arrow_udf(passage_probes.PROBES_SCHEMA)
    def select_probes_udf(seen_shingles: pa.Array, starts: pa.Array) -> pa.Array:
        return passage_probes.select_probes(seen_shingles, starts, rules)

    anchor_group_cols = inline(
        find_shared_shingles_udf("blocks", "windows", coalesce("settled", array()))
    )
    anchor_groups = materialize(
        coded.join(_collect_matched_ranges(matches), "doc_id", "left").select(
            "doc_id", anchor_group_cols
        )
    )
    shingles = anchor_groups.select("doc_id", "anchor", inline("shingles"))
    unmatched = anchor_groups.filter(size("starts") > 0)
    counts = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("earliest"),
        F.max(when(col("asked"), col("doc_id"))).alias("latest"),
    )
    counts = materialize(counts.filter(col("earliest") < col("latest")).drop("latest"))
    seen_shingles = (
        skew_join(
            unmatched.select("doc_id", "anchor", inline("shingles")).filter("asked"),
            counts,
            ["shingle"],
        )
        .filter(col("earliest") < col("doc_id"))
        .groupBy("doc_id", "anchor")
        .agg(
            sort_array(collect_list(struct("place", "shingle", "holders"))).alias(
                "seen"
            )
        )
        .filter(size("seen") >= rules.width - rules.slack)
        .join(
            unmatched.select("doc_id", "anchor", "starts").hint("merge"),
            ["doc_id", "anchor"],
        )
    )
    return (
        materialize(
            seen_shingles.select("doc_id", inline(select_probes_udf("seen", "starts")))
        ),
        shingles,
    )


def _verified(
    candidates: DataFrame, coded: DataFrame, rules: PassageRules
) -> DataFrame:
    unpivot_expr = "stack(2, true, doc_id, start, false, source_doc_id, start - shift) AS (own, id, begin)"
    sides = candidates.selectExpr("struct(*) AS candidate", unpivot_expr)
    begin = greatest("begin", lit(0))
    end = col("begin") + col("candidate.length")
    block_ids = sequence(
        (begin / BLOCK_WORDS).cast("int"), ((end - 1) / BLOCK_WORDS).cast("int")
    )
    blocks = coded.select("doc_id", posexplode("blocks")).toDF("id", "block", "codes")
    required_blocks = sides.withColumn("block", explode(block_ids))
    joined = skew_join(
        required_blocks,
        bloom_semi_join(blocks, required_blocks, ["id", "block"]),
        ["id", "block"],
    )

    offset = col("block") * BLOCK_WORDS
    skipped_words = greatest(begin - offset, lit(0))
    codes = substring(
        "codes",
        skipped_words * CODE_BYTES + 1,
        (end - offset - skipped_words) * CODE_BYTES,
    )

    def collect_codes(condition: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("block", codes.alias("codes"))))
        )["codes"]

    @arrow_udf(passage_matching.MATCHES_SCHEMA)
    def match_passages_udf(
        target: pa.Array, source: pa.Array, source_offset: pa.Array
    ) -> pa.Array:
        return passage_matching.match_passages(target, source, source_offset, rules)

    pairs = joined.groupBy("candidate").agg(
        collect_codes(col("own")).alias("own"),
        collect_codes(~col("own")).alias("source"),
    )
    start = col("candidate.start")
    source_start = col("candidate.start") - col("candidate.shift")
    return pairs.select(
        "candidate",
        inline(match_passages_udf("own", "source", greatest(-source_start, lit(0)))),
    ).select(
        "candidate.doc_id",
        "candidate.source_doc_id",
        (start + col("start")).alias("start_word"),
        (start + col("end")).alias("end_word"),
        (source_start + col("source_start")).alias("source_start"),
        (source_start + col("source_end")).alias("source_end"),
        "similarity",
        (start + col("first")).alias("first"),
        (start + col("last")).alias("last"),
    )
