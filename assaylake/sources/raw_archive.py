"""Read an archive of CSV files with differing headers.

Spark's CSV reader matches columns across files by position, which silently swaps them, and reading each file
separately does not scale to a large archive. This module attaches the file's header to each record and resolves
columns by name, using a single query plan for any number of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
    zeroifnull,
)

from assaylake.distributed.skew import skew_join
from assaylake.functions.text import blank_to_null
from assaylake.runtime import evaluate_once, materialize, repartition_if_small
from assaylake.schemas import deduplicate_column_names

# Records from files larger than this are repartitioned across tasks.
LONG_FILE_BYTES = 4 << 20
RECORDS_PER_PIECE = 1000

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_RECORD = (
    rf"(?:\A{_BYTE_ORDER_MARK})?+(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
)
_FIELD_TEXT = rf'("?)((?<="){_QUOTED_TEXT}|[^,]*+)\1,'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'


@dataclass(frozen=True)
class RawArchive:
    """A parsed CSV archive: ``files`` has each file's ``header``; ``records`` adds per-record ``place`` and ``fields``.

    Both DataFrames include ``file_name``. Blank lines are skipped.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_contents(cls, files: DataFrame) -> RawArchive:
        """Build an archive from a ``content`` column holding whole files or chunks from :func:`read_folder`.

        Other columns are passed through.
        """
        start = col("start") if "start" in files.columns else lit(0)
        passthrough_cols = [
            column for column in files.columns if column not in ("content", "start")
        ]
        header = _split_fields(
            blank_to_null(regexp_extract("content", _RECORD, 1))
        ).alias("header")
        lines = posexplode(regexp_extract_all("content", lit(_RECORD), 1)).alias(
            "line_number", "line"
        )

        def extract_records(file_subset: DataFrame) -> DataFrame:
            data_lines = (
                file_subset.select("*", header)
                .select("*", lines)
                .filter(col("line_number") > 0)
            )
            return data_lines.select(
                *passthrough_cols,
                "header",
                (start + col("line_number")).alias("place"),
                "line",
            )

        is_large = octet_length("content") > LONG_FILE_BYTES
        repartitioned = extract_records(files.filter(is_large)).repartition(
            "file_name", "place"
        )
        records = extract_records(
            repartition_if_small(files.filter(~is_large), "file_name")
        ).unionByName(repartitioned)
        fields = _split_fields(col("line")).alias("fields")
        headers = files.filter(start == 0).select(*passthrough_cols, header)
        return cls(
            headers, records.select(*passthrough_cols, "header", "place", fields)
        )

    def column_names(self) -> list[str]:
        """Return the sorted, distinct column names across all files."""
        return sorted(
            row[0] for row in self.files.select(explode("header")).distinct().collect()
        )

    def table(self, columns: Sequence[str], numbered: bool = False) -> DataFrame:
        """Union all files by column name, returning ``columns`` as strings. Missing columns and empty fields are null.

        If ``numbered``, include ``place``, each record's position in its file.
        """
        passthrough_cols = self.records.drop(
            "header", "fields", *([] if numbered else ["place"])
        ).columns
        aligned = evaluate_once(
            self.records, aligned=transform(lit(list(columns)), _get_field)
        )
        flattened = aligned.select(
            *passthrough_cols, *[get("aligned", index) for index in range(len(columns))]
        )
        return flattened.toDF(*deduplicate_column_names([*passthrough_cols, *columns]))

    def cells(self) -> DataFrame:
        """Unpivot the records into one row of ``column_name`` and ``value`` per non-empty field."""
        cells = self.records.select(inline(arrays_zip("header", "fields"))).toDF(
            "column_name", "value"
        )
        return cells.filter(isnotnull("column_name") & (col("value") != ""))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name`` and ``content`` of each ``*.csv`` file directly in ``folder``, regardless of size.

    Large files are split into chunks. Each chunk is CSV text that includes the file's header, with its record offset
    in ``start``. Zero-byte files are skipped.
    """
    is_large = col("_metadata.file_size") > LONG_FILE_BYTES
    small_files = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.csv"
    ).filter(~is_large)
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").filter(
        is_large
    )
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    chunks = _pieces(lines.select(source_file_name(), "value", sort_key))
    return chunks.union(small_files.select(source_file_name(), "value", lit(0)))


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file as ``file_name``."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Group lines into chunks that end on record boundaries, and prepend the file's header to each."""
    start = greatest(
        floor((col("records_before") - 1) / RECORDS_PER_PIECE) * RECORDS_PER_PIECE + 1,
        lit(0),
    )
    text = array_join(
        sort_array(collect_list(struct("place", "value")))["value"], "\n"
    ).alias("text")
    chunks = materialize(
        _with_records_before(lines).groupBy("file_name", start.alias("start")).agg(text)
    )
    headers = materialize(
        chunks.filter(col("start") == 0).select(
            "file_name", col("text").alias("header")
        )
    )
    content = concat_ws("\n", when(col("start") > 0, col("header")), "text", lit(""))
    return skew_join(chunks, headers, ["file_name"]).select(
        "file_name", content.alias("content"), "start"
    )


def _with_records_before(lines: DataFrame) -> DataFrame:
    """Add ``records_before``, the number of records that end before each line in its file.

    Each file block is counted independently for both possible initial states: outside and inside quotes. A pass over
    the per-block summaries then resolves each block's actual initial state and record offset.
    """
    line = col("value")
    block_keys = ["file_name", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("place")
    file_window = Window.partitionBy("file_name").orderBy("block")
    transition_cols = {
        "block": col("place.file_block_start"),
        "from_outside": line.rlike(_ENDS_IN_QUOTES),
        "from_inside": concat(lit('"'), line).rlike(_ENDS_IN_QUOTES),
    }
    counts = [
        count_if(~col("quoted")[state] & ~line.isin("", "\r")) for state in (0, 1)
    ]
    prior_counts = array(
        *[
            count.over(block_window.rowsBetween(Window.unboundedPreceding, -1))
            for count in counts
        ]
    )
    annotated = _with_quote_state(lines.withColumns(transition_cols), block_window)
    annotated = materialize(
        annotated.select(
            *block_keys, "place", "value", "quoted", prior_counts.alias("before")
        )
    )

    end_states = max_by("quoted", "place")
    block_summaries = annotated.groupBy(*block_keys).agg(
        end_states[0].alias("from_outside"),
        end_states[1].alias("from_inside"),
        array(*counts).alias("records"),
    )
    offset = F.sum(get("records", col("began"))).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        _with_quote_state(block_summaries, file_window)
        .withColumn("began", lag(col("quoted")[0].cast("int"), 1, 0).over(file_window))
        .select(*block_keys, "began", zeroifnull(offset).alias("offset"))
    )
    records_before = col("offset") + get("before", col("began"))
    return annotated.join(materialize(block_offsets), block_keys).withColumn(
        "records_before", records_before
    )


def _with_quote_state(rows: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Add ``quoted``: whether each row ends inside quotes, for both initial states (0 = outside, 1 = inside).

    ``from_outside`` and ``from_inside`` define each row's state transition: set, toggle or leave unchanged.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flips = col("flips")
    last_set = last(
        when(from_outside == from_inside, from_outside.cast("int") + flips), True
    )
    return (
        rows.withColumn(
            "flips", count_if(from_outside & ~from_inside).over(running_window)
        )
        .withColumn("last_set", last_set.over(running_window))
        .withColumn(
            "quoted",
            array(
                *[
                    (coalesce("last_set", lit(state)) + flips) % 2 == 1
                    for state in (0, 1)
                ]
            ),
        )
    )


def _split_fields(line: Column) -> Column:
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_TEXT), 2)
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(line.contains('""'), unescaped).otherwise(fields)


def _get_field(name: Column) -> Column:
    return blank_to_null(get("fields", array_position("header", name).cast("int") - 1))
