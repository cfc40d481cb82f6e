"""Tests for readers and writers. The edge-case strings and malformed response bodies are synthetic."""

import csv
import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from assaylake import runtime, schemas
from assaylake.sources import (
    bronze,
    csv_files,
    keyed_table,
    raw_archive,
    sql_tables,
    tables,
)
from assaylake.sources.bronze import write_by_target
from assaylake.sources.raw_archive import RawArchive
from assaylake.sources.responses import ASSOCIATIONS, DRUGS, parse_responses
from assaylake.sources.workspace import Workspace
from tests.builders import make_df, response, values

EDGE_CASE_STRINGS = [
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    '\\"',
    " padded ",
    "NA",
    "😀",
    "#x",
    '"',
    "\t",
]

FILES = {
    "crlf.csv": 'a,b\r\n"x\r\ny",1\r\n2,"\r\n\r\n"",\n"\r\n"\n","\n"\r\n3" pipe,"\n4,5\n"\r\n',
    "mixed.csv": 'a,b\n1,CCO\r\n2,\r\n3,"cr\r"\n',
    "plain.csv": 'a,b\n1,"x, ""y""\nz"\n\n2,back\\\n',
    "re ordered+.csv": "b,a\r\n NA ,3\r\n,4",
    "wider.csv": '\N{ZERO WIDTH NO-BREAK SPACE}"a",c,b\n5,😀,""\n6\n7,5" tube,q,surplus\n',
    "header_only.csv": "a,d\n",
    "empty.csv": "",
}
EXPECTED_RECORDS = [
    ("crlf.csv", "x\r\ny", "1", None),
    ("crlf.csv", "2", '\r\n\r\n",\n', None),
    ("crlf.csv", "\n", "\n", None),
    ("crlf.csv", '3" pipe', "\n4,5\n", None),
    ("mixed.csv", "1", "CCO", None),
    ("mixed.csv", "2", None, None),
    ("mixed.csv", "3", "cr\r", None),
    ("plain.csv", "1", 'x, "y"\nz', None),
    ("plain.csv", "2", "back\\", None),
    ("re ordered+.csv", "3", " NA ", None),
    ("re ordered+.csv", "4", None, None),
    ("wider.csv", "5", None, "😀"),
    ("wider.csv", "6", None, None),
    ("wider.csv", "7", "q", '5" tube'),
]


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    df = make_df(
        spark,
        [(text, i) for i, text in enumerate([*EDGE_CASE_STRINGS, "", None])],
        "text string, id int",
    )
    csv_files.write_csv(df, str(tmp_path))
    result_df = csv_files.read_csv_typed(spark, str(tmp_path), df.schema).orderBy("id")
    assert [row.text for row in result_df.collect()] == [*EDGE_CASE_STRINGS, None, None]

    stdlib_result = {}
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as lines:
            stdlib_result |= {
                int(row["id"]): row["text"] for row in csv.DictReader(lines)
            }
    assert stdlib_result == dict(enumerate([*EDGE_CASE_STRINGS, "", ""]))


def test_plain_csv_reader_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv_text(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("long_file_bytes", [0, raw_archive.LONG_FILE_BYTES])
@pytest.mark.parametrize("held_in", ["table", "folder"])
def test_archive_aligns_each_file_by_its_own_header(
    spark, tmp_path, monkeypatch, configure, held_in, long_file_bytes
):
    monkeypatch.setattr(raw_archive, "LONG_FILE_BYTES", long_file_bytes)
    monkeypatch.setattr(raw_archive, "RECORDS_PER_PIECE", 2)
    configure("spark.sql.files.maxPartitionBytes", "40")
    for name, content in {**FILES, "left.csv.bak": "a\n9\n"}.items():
        (tmp_path / name).write_bytes(content.encode())
    files_df = make_df(spark, list(FILES.items()), schemas.TABLES["raw_exports"])
    archive = RawArchive.from_contents(
        files_df
        if held_in == "table"
        else raw_archive.read_folder(spark, str(tmp_path))
    )
    assert archive.column_names() == ["a", "b", "c", "d"]
    assert archive.files.dropna().count() == len(FILES) - 1
    sorted_df = (
        archive.table(["a", "b", "c"], numbered=True)
        .orderBy("file_name", "place")
        .drop("place")
    )
    assert [tuple(row) for row in sorted_df.collect()] == EXPECTED_RECORDS


def test_large_file_is_split_into_records_per_block(
    spark, tmp_path, monkeypatch, configure
):
    plans, materialize = [], raw_archive.materialize

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        return materialize(df)

    def iter_text_window_partition_specs(node):
        if node.nodeName() == "Window" and {"value", "text"} & set(
            node.child().schema().fieldNames()
        ):
            yield node.partitionSpec().mkString(",")
        for i in range(node.children().size()):
            yield from iter_text_window_partition_specs(node.children().apply(i))

    monkeypatch.setattr(raw_archive, "materialize", spy_materialize)
    monkeypatch.setattr(raw_archive, "LONG_FILE_BYTES", 0)
    monkeypatch.setattr(raw_archive, "RECORDS_PER_PIECE", 3)
    configure("spark.sql.files.maxPartitionBytes", "150")
    notes = ['one "line",\n\n' * (n * n % 29) + "end" for n in range(16)]
    records = [
        '{},"{}"\n'.format(n, note.replace('"', '""')) for n, note in enumerate(notes)
    ]
    (tmp_path / "long.csv").write_text("a,b\n" + "".join(records))
    result_df = RawArchive.from_contents(
        raw_archive.read_folder(spark, str(tmp_path))
    ).table(["a", "b"], numbered=True)
    assert [(row.a, row.b) for row in result_df.orderBy("place").collect()] == list(
        zip(map(str, range(16)), notes)
    )
    partition_specs = [
        spec for plan in plans for spec in iter_text_window_partition_specs(plan)
    ]
    assert partition_specs and all("block" in spec for spec in partition_specs)


def test_archive_keeps_columns_with_conflicting_names(spark):
    files_df = make_df(
        spark,
        [("f.csv", "a,A,file_name,,x.y\n1,2,3,4,5\n")],
        schemas.TABLES["raw_exports"],
    )
    archive = RawArchive.from_contents(files_df)
    [row] = archive.table(archive.column_names()).collect()
    assert row.asDict() == {
        "file_name": "f.csv",
        "_": "4",
        "A": "2",
        "a_": "1",
        "file_name_": "3",
        "x.y": "5",
    }


def test_archive_reads_long_fields_without_truncation(spark):
    text = 'word "quoted",\n' * 50_000
    content = 'a,b\n"' + text.replace('"', '""') + '",end\n'
    archive = RawArchive.from_contents(
        make_df(spark, [("long.csv", content)], schemas.TABLES["raw_exports"])
    )
    assert values(archive.table(["a", "b"])) == [("long.csv", text, "end")]


@pytest.mark.parametrize("rebalance_bytes", [0, bronze.REBALANCE_BYTES])
def test_bronze_write_preserves_partitions_absent_from_input(
    spark, tmp_path, monkeypatch, rebalance_bytes
):
    monkeypatch.setattr(bronze, "REBALANCE_BYTES", rebalance_bytes)
    schema = "id int, diana_objetivo string"
    path = str(tmp_path / "bronze")
    assert write_by_target(make_df(spark, [], schema), path).count() == 0
    write_by_target(
        make_df(spark, [(1, "007"), (2, "A/B c"), (3, "A/B c")], schema), path
    )
    assert values(write_by_target(make_df(spark, [(4, "A/B c")], schema), path)) == [
        (1, "007"),
        (4, "A/B c"),
    ]


def test_default_panel_preserves_order(spark):
    assert [row[1] for row in values(tables.make_panel(spark))] == [
        "ACHE",
        "BACE1",
        "MAPT",
        "GSK3B",
    ]


@pytest.mark.parametrize("kind", [ASSOCIATIONS, DRUGS], ids=lambda kind: kind.name)
def test_response_status_depends_only_on_body(spark, kind):
    statuses = {
        '{"data": {"disease": {}}}': "ok",
        ' {"errors": [1], "data": {"disease": {"name": "a", "name": "b"}}}\n': "ok",
        '{"data": {"disease": {"associatedTargets": {"rows": [{"score": "high"}]}}}}': "ok",
        '{"data": {"disease": null}}': "not_found",
        '{"data": {}}': "not_found",
    }
    invalid_bodies = [
        None,
        "",
        "null",
        "<html></html>",
        '{"data": null}',
        '{"data": 5}',
        '{"data": {"disease": "x"}}',
        '{"data": {"disease": []}}',
        '{"data": {"disease": {}}',
        '{"data": {"disease": {}}}}',
        '{"data": {"disease": {}}} trailing',
        '{"data": {"disease": {}}},"errors":[]',
        '{"data": {"disease": {}}},{"data": {"disease": {}}}',
        '{"data": {"disease": {}}}],"more":[{}',
        '{"data": {"disease": {}}},{"_seal":0}]}',
        '{"data": {"disease": {}}, "more": [1,',
        '[{"data": {"disease": {}}}]',
        "{'data': {'disease': {}}}",
        '{"data": {"disease": {"associatedTargets": {"rows": [{"score": NaN}]}}}}',
    ]
    statuses |= dict.fromkeys(invalid_bodies, "failed")
    statuses = {
        body and body.replace("disease", kind.root): status
        for body, status in statuses.items()
    }
    responses_df = make_df(
        spark, [response(1, "D", 0, body) for body in statuses], schemas.RESPONSE
    )
    for columns in ([], list(kind.columns)):
        assert (
            dict(values(parse_responses(responses_df, kind, columns), "body", "status"))
            == statuses
        )


class TestKeyedTable:
    CHANGES = "key string, value int, _deleted boolean"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return Workspace(spark, tmp_path).keyed_table(
            "t", schemas.record(key=schemas.TEXT, value=schemas.INT), ["key"]
        )

    def test_commits_insert_update_and_delete(self, spark, table):
        assert values(table.read()) == []
        table.commit(
            make_df(
                spark, [("a", 1, False), ("b", 2, False), ("z", 0, True)], self.CHANGES
            )
        )
        table.commit(
            make_df(
                spark,
                [("a", None, False), ("b", 0, True), ("c", 3, False)],
                self.CHANGES,
            )
        )
        table.commit(make_df(spark, [("b", 4, False), ("c", 0, True)], self.CHANGES))
        assert values(table.read()) == [("a", None), ("b", 4)]
        assert values(table.read(as_of=1)) == [("a", None), ("c", 3)]
        assert values(
            table.lookup(make_df(spark, [("b",), ("b",), ("c",)], "key string"))
        ) == [("b", 4)]

    def test_merges_changes_too_large_to_broadcast(self, spark, table, configure):
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        table.commit(
            make_df(
                spark,
                [(key, 1, False) for key in ("a", "b", "kept", "", None)],
                self.CHANGES,
            )
        )
        table.commit(
            make_df(
                spark,
                [("a", None, False), ("b", 0, True), ("c", 3, False)],
                self.CHANGES,
            )
        )
        table.commit(
            make_df(
                spark,
                [("b", 4, False), ("c", 0, True), ("unknown", 0, True)],
                self.CHANGES,
            )
        )
        assert values(table.read()) == [
            ("", 1),
            ("a", None),
            ("b", 4),
            ("kept", 1),
            (None, 1),
        ]
        assert values(table.read(as_of=1)) == [
            ("", 1),
            ("a", None),
            ("c", 3),
            ("kept", 1),
            (None, 1),
        ]

    def test_partial_commit_is_ignored_then_overwritten(self, spark, table, tmp_path):
        table.commit(make_df(spark, [("a", 1, False)], self.CHANGES))
        partial_commit_dir = tmp_path / "t" / "000000000001-changes"
        partial_commit_dir.mkdir()
        (partial_commit_dir / "part-0.parquet").write_bytes(b"cut off")
        assert values(table.read()) == [("a", 1)]
        table.commit(make_df(spark, [("a", 2, False)], self.CHANGES))
        assert values(table.read()) == [("a", 2)]

    def test_commits_are_visible_with_success_markers_disabled(
        self, spark, table, configure
    ):
        configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        table.commit(make_df(spark, [("a", 1, False)], self.CHANGES))
        assert values(table.read()) == [("a", 1)]

    def test_replayed_version_is_a_no_op(self, spark, table):
        table.commit(make_df(spark, [("a", 1, False)], self.CHANGES), version=0)
        table.commit(make_df(spark, [("a", 2, False)], self.CHANGES), version=0)
        assert values(table.read()) == [("a", 1)]

    def test_changes_are_compacted_into_snapshots(
        self, spark, table, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "COMMITS_PER_SNAPSHOT", 2)
        for i in range(4):
            table.commit(
                make_df(spark, [("a", i, i == 2), (f"k{i}", 0, False)], self.CHANGES)
            )
        assert (tmp_path / "t" / "000000000002-snapshot").exists()
        assert values(table.read(as_of=2), "key") == ["k0", "k1", "k2"]
        assert values(table.read())[:2] == [("a", 3), ("k0", 0)]


def test_sql_tables_are_replaced_and_queried_with_parameters(spark, tmp_path):
    sql_tables.replace_table(spark.range(9), "numbers", str(tmp_path))
    sql_tables.replace_table(spark.range(3).toDF("n"), "numbers", str(tmp_path))
    result_df = sql_tables.query_table(
        spark, "SELECT n FROM IDENTIFIER(:table) WHERE n >= :low", "numbers", low=1
    )
    assert values(result_df, "n") == [1, 2]


def test_relative_table_path_resolves_against_working_directory(spark, tmp_path):
    sql_tables.replace_table(
        spark.range(3), "relative", os.path.relpath(tmp_path / "table")
    )
    assert (tmp_path / "table" / "_SUCCESS").exists()


def test_jdbc_errors_propagate(spark):
    with pytest.raises(Exception, match="No suitable"):
        sql_tables.replace_jdbc_table(spark.range(1), "jdbc:nothing:", "numbers")
    with pytest.raises(Exception, match="No suitable"):
        sql_tables.query_jdbc(spark, "jdbc:nothing:", "SELECT 1")


def test_materialize_writes_to_checkpoint_dir(spark):
    [file, *_] = runtime.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)


def test_only_small_lookups_are_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    small_df = spark.range(10)
    large_df = spark.range(10**8).filter(col("id") >= 0)
    assert runtime.broadcast_if_small(large_df) is large_df
    assert runtime.broadcast_if_small(small_df) is not small_df
