"""Every streaming flow must match the batch result despite crashes, restarts and late data. All rows are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assaylake.plans.catalog import get_all_jobs
from assaylake.sources.tables import read_table
from assaylake.sources.workspace import Workspace
from assaylake.streaming.activities import multitarget_flow
from assaylake.streaming.flow import RewrittenInputError, stream_table
from tests.builders import PANEL, activity, update, values, write_tables

STREAMS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}


def test_correcting_malformed_potency_fully_retracts_it_from_aggregates(
    spark, tmp_path
):
    first_batch = [
        update(1, 0, activity(1, pchembl="7.1")),
        update(2, 0, activity(2, pchembl="2" + "0" * 40)),
    ]
    data_dir = write_tables(
        tmp_path / "data", panel=PANEL, activity_updates=first_batch
    )
    assert values(STREAMS["stream_gold_counts"](spark, data_dir, tmp_path / "out")) == [
        ("MAPT", "Muy Alta", 2, 1e40)
    ]
    write_tables(
        tmp_path / "data", activity_updates=[update(3, 5, activity(2, pchembl="4"))]
    )
    corrected_df = STREAMS["stream_gold_counts"](spark, data_dir, tmp_path / "out")
    assert values(corrected_df) == [
        ("MAPT", "Baja", 1, 4.0),
        ("MAPT", "Muy Alta", 1, 7.1),
    ]


def test_running_flow_emits_only_changed_molecules(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    first_batch = [activity(1, "A"), activity(2, "A"), activity(9, "B", "T2")]
    data_dir = write_tables(tmp_path / "data", panel=PANEL, activities=first_batch)
    workspace = Workspace(spark, tmp_path / "out")
    flow = multitarget_flow(
        stream_table(workspace, data_dir, "activities"),
        read_table(spark, data_dir, "panel"),
        workspace,
    )
    query = flow.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(flow.result(), "id_farmaco") == ["A"]
        write_tables(tmp_path / "data", activities=[activity(3, "B")])
        query.processAllAvailable()
    finally:
        query.stop()
    [changes_dir] = (tmp_path / "out" / "multitarget_stream").glob("*-changes")
    assert values(
        spark.read.parquet(str(changes_dir)), "id_farmaco", "lista_dianas"
    ) == [("B", ["MAPT", "GSK3B"])]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_backlog_is_fully_processed_across_micro_batches(spark, tmp_path):
    for i in range(7):
        data_dir = write_tables(tmp_path / "data", activities=[activity(i)])
    batch_sizes = []
    stream_df = stream_table(Workspace(spark, tmp_path / "out"), data_dir, "activities")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert batch_sizes == [2, 2, 2, 1]


def test_rewritten_input_file_raises(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    data_dir = write_tables(tmp_path / "data", panel=PANEL)

    def write_single_file(num_rows: int) -> None:
        table = pa.Table.from_pylist([activity(i) for i in range(num_rows)])
        pq.write_table(table, tmp_path / "data" / "activities.parquet")

    write_single_file(3)
    assert [
        STREAMS["stream_silver"](spark, data_dir, tmp_path / "out").count()
        for _ in range(2)
    ] == [3, 3]
    write_single_file(6)
    with pytest.raises(RewrittenInputError, match="activities.parquet"):
        STREAMS["stream_silver"](spark, data_dir, tmp_path / "out")


def test_new_raw_files_are_ingested_exactly_once(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", panel=PANEL)
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "raw_mapt_1.csv").write_text(
        "molecule_chembl_id,standard_value,pchembl_value\nM1,30,7\nM2,0,7\n"
    )
    STREAMS["stream_raw_files"](spark, data_dir, tmp_path / "out", raw_dir=str(raw_dir))
    (raw_dir / "raw_mapt_2.csv").write_text(
        "pchembl_value,new,molecule_chembl_id,standard_value\r\n5,x,M3,9\r\n"
    )
    totals_df = STREAMS["stream_raw_files"](
        spark, data_dir, tmp_path / "out", raw_dir=str(raw_dir)
    )
    assert values(totals_df) == [("MAPT", 2, 3, 2, 6.0)]
    assert values(
        spark.read.parquet(str(tmp_path / "out" / "raw_silver")), "id_farmaco"
    ) == ["M1", "M3"]
