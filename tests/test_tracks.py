"""Tests for the outputs, reports, failure handling and resume behavior of the bioactivity and target tracks."""

import pytest

from assaylake import cli, schemas
from assaylake.operators import targets as target_operators
from assaylake.operators.silver import bronze_rows
from assaylake.plans.archive import jobs as archive
from assaylake.plans.bioactivity import jobs as bioactivity
from assaylake.plans.bioactivity import stages
from assaylake.plans.ingest import jobs as ingest
from assaylake.plans.targets import jobs as targets
from assaylake.plans.targets.stages import build_target_track
from assaylake.plans.track import MissingInputError, Stage, Track
from assaylake.sources import bronze
from assaylake.sources.responses import UnusableResponseError
from assaylake.sources.tables import read_tables, table_signature
from assaylake.sources.workspace import Workspace
from tests.builders import (
    PANEL,
    activity,
    association_body,
    drug,
    drug_body,
    entry,
    read_export,
    response,
    stored,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    boundary_entries = [
        entry("G1", 0.9, {"gene_burden": 0.301, "known_drug": 0.9}, literature=0.5),
        entry(
            "G2",
            0.8,
            {"ot_genetics_portal": 0.099, "known_drug": 0.401, "europepmc": 0.9},
        ),
        entry(
            "G3", 0.70001, {"gene_burden": 0.1, "known_drug": 0.9, "europepmc": 0.401}
        ),
        entry(
            "G4", 0.70004, {"gene_burden": 0.3004, "known_drug": 0.4, "europepmc": 0.4}
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        panel=PANEL,
        activities=[
            activity(1, "M1", "T2", "8", molecule_pref_name="Named later"),
            activity(2, "M1", "T1", "5"),
            activity(3, "M1", "T1", "5"),
            *[activity(4, "M2", "T1", "4.5", molecule_pref_name='Two "lines",\nhere')]
            * 2,
            activity(5, "M3", "T2", "7"),
            activity(6, "M3", "T2", None),
        ],
        gene_lookups=[
            {"lookup_id": 1, "gene_name": "gsk3b"},
            {"lookup_id": 2, "gene_name": "nope"},
        ],
        target_dictionary=[
            {"pos": 0, "target_chembl_id": "T2", "target_gene_name": "GSK3B"}
        ],
        association_responses=[
            response(1, "D1", 0, association_body(boundary_entries)),
            response(2, "D1", 5, None),
            response(3, "D2", 0, '{"data": {"disease": null}}'),
        ],
        drug_responses=[
            response(1, "G1", 0, drug_body([drug("X", 4), drug("X", 4)])),
            response(2, "G2", 0, ""),
        ],
    )


def test_mining_counts_rows_by_default_and_targets_on_request(spark, data, tmp_path):
    assert values(bioactivity.mine_multitarget(spark, data, tmp_path)) == [
        ("M1", 3, "['MAPT', 'GSK3B']", 6.0, "Sin nombre", 1),
        ("M2", 2, "['MAPT']", 4.5, 'Two "lines",\nhere', 2),
    ]
    assert values(stored(spark, tmp_path, "reports/multitarget"), "rank", "total") == [
        (1, 2),
        (2, 2),
    ]
    bioactivity.mine_multitarget(spark, data, tmp_path, by="targets")
    assert [row["lista_dianas"] for row in read_export(tmp_path, "multitarget")] == [
        "['MAPT', 'GSK3B']"
    ]


def test_bioactivity_track_writes_each_layer_and_skips_completed_stages(
    spark, data, tmp_path
):
    expected = [("ACHE", 0, 0, 0, 0), ("GSK3B", 3, 2, 2, 1), ("MAPT", 4, 4, 4, 2)]
    assert values(bioactivity.run_bioactivity_track(spark, data, tmp_path)) == expected
    assert (
        stored(spark, tmp_path, "bronze/diana_objetivo=MAPT").columns
        == schemas.ACTIVITY.names
    )
    assert values(stored(spark, tmp_path, "reports/silver_rows")) == [
        ("GSK3B", 2),
        ("MAPT", 4),
        (None, 6),
    ]
    workspace = Workspace(spark, tmp_path)
    input_signature = table_signature(spark, data, "activities", "panel")
    assert spark.table(workspace.table_name("gold")).schema == schemas.SILVER

    activities, panel = read_tables(spark, data, "activities", "panel")
    track = stages.build_bioactivity_track(
        workspace, bronze_rows(activities, panel), panel, input_signature
    )
    assert track.run() == []
    track.run_stage("bronze")
    assert track.run() == ["silver", "gold", "multitarget"]
    assert values(bioactivity.run_bioactivity_track(spark, data, tmp_path)) == expected


def test_failed_rerun_marks_completed_stage_incomplete(spark, tmp_path):
    failures = []

    def flaky_stage() -> None:
        if failures:
            raise failures.pop()

    steps = {
        "a": Stage(list),
        "b": Stage(flaky_stage, needs="a"),
        "c": Stage(list, needs="b"),
        "d": Stage(list),
    }
    track = Track(Workspace(spark, tmp_path), steps)
    with pytest.raises(MissingInputError):
        track.run_stage("b")
    assert track.run(until="b") == ["a", "b"]
    assert track.run() == ["c", "d"]

    failures.append(OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        track.run_stage("b")
    assert track.run() == ["b", "c"]


@pytest.mark.parametrize(
    "job", [bioactivity.run_bioactivity_track, archive.run_track_from_raw_files]
)
def test_new_records_and_labels_invalidate_completed_bioactivity_track(
    spark, tmp_path, job
):
    def write_batch(index: int) -> str:
        entry = PANEL[index]
        csv_text = "molecule_chembl_id,standard_value,pchembl_value\nM1,100,6\n"
        raw_file = {
            "file_name": f"raw_{entry['diana_objetivo'].lower()}_1.csv",
            "content": csv_text,
        }
        activities = [activity(index, target=entry["target_chembl_id"])]
        return write_tables(
            tmp_path / "data",
            panel=[entry],
            activities=activities,
            raw_exports=[raw_file],
        )

    assert values(job(spark, write_batch(0), tmp_path / "out")) == [
        ("MAPT", 1, 1, 1, 0)
    ]
    data = write_batch(1)
    assert values(job(spark, data, tmp_path / "out")) == [
        ("GSK3B", 1, 1, 1, 1),
        ("MAPT", 1, 1, 1, 1),
    ]
    part_files = set((tmp_path / "out").rglob("part-*"))
    job(spark, data, tmp_path / "out")
    assert set((tmp_path / "out").rglob("part-*")) == part_files


def test_new_responses_invalidate_only_dependent_target_stages(spark, tmp_path):
    associations = [response(1, "D1", 0, association_body([entry("G1", 0.9)]))]
    data = write_tables(
        tmp_path / "data", association_responses=associations, drug_responses=[]
    )

    def run_pending_stages() -> list[str]:
        return build_target_track(Workspace(spark, tmp_path / "out"), data).run()

    assert len(run_pending_stages()) == 3
    assert run_pending_stages() == []
    write_tables(
        tmp_path / "data",
        drug_responses=[response(1, "G1", 0, drug_body([drug("X", 4)]))],
    )
    assert run_pending_stages() == ["drug_landscape"]
    assert [
        row["drug_name"] for row in read_export(tmp_path / "out", "drug_landscape")
    ] == ["X"]


def test_missing_or_incomplete_export_leaves_gold_unchanged(spark, data, tmp_path):
    assert values(bioactivity.load_gold(spark, data, tmp_path, table="kept_gold")) == [
        ("GSK3B", 2),
        ("MAPT", 4),
    ]
    (tmp_path / "empty").mkdir()
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    (tmp_path / "unfinished" / "part-0.csv").write_text(",".join(schemas.SILVER.names))
    for export in ("missing", "empty", "unfinished"):
        for job in (bioactivity.load_gold, bioactivity.load_and_mine_export):
            with pytest.raises(MissingInputError):
                job(
                    spark,
                    data,
                    tmp_path,
                    export=str(tmp_path / export),
                    table="kept_gold",
                )
    assert spark.table("kept_gold").count() == 6


def test_mining_existing_export_uses_file_order_and_leaves_other_tables_unchanged(
    spark, data, tmp_path
):
    csv_text = (
        "id_farmaco,diana_objetivo,nombre,note,ic50_nm,pchembl,anio,smiles,nivel_potencia\n"
        'M2,B," NA, ""x""\n",,1,5,0,,Media\nM1,B,Sin nombre,,1,6,0,,Media\nM1,A,Later,,1,8,0,,Muy Alta\n'
        "M3,A,Once,,1,9,0,,Muy Alta\nM2,B,Other,,1,5,0,,Media\nM1,B,Last,,1,7,0,,Muy Alta\n"
    )
    export = tmp_path / "silver.csv"
    output_a = tmp_path / "first"
    output_b = tmp_path / "second"
    export.write_text(csv_text)
    bioactivity.load_gold(spark, data, output_a)
    assert values(
        bioactivity.load_and_mine_export(spark, data, output_b, export=str(export))
    ) == [
        ("M1", 3, "['B', 'A']", 7.0, "Sin nombre", 3),
        ("M2", 2, "['B']", 5.0, ' NA, "x"\n', 2),
    ]
    assert export.read_text() == csv_text
    assert [row["id_farmaco"] for row in read_export(output_b, "multitarget")] == [
        "M1",
        "M2",
    ]
    assert values(stored(spark, output_b, "reports/gold_rows")) == [("A", 2), ("B", 4)]
    assert set(
        values(
            spark.table(Workspace(spark, output_a).table_name("gold")), "diana_objetivo"
        )
    ) == {"GSK3B", "MAPT"}


def test_large_extraction_reports_rows_written_including_zero(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(bronze, "REBALANCE_BYTES", 0)
    bioactivity.extract_bronze(spark, data, tmp_path)
    assert values(stored(spark, tmp_path, "reports/bronze_rows")) == [
        ("ACHE", 0, 0),
        ("GSK3B", 3, 3),
        ("MAPT", 4, 4),
    ]
    off_panel_data = write_tables(
        tmp_path / "later", panel=PANEL, activities=[activity(1, target="T7")]
    )
    bioactivity.extract_bronze(spark, off_panel_data, tmp_path)
    assert values(stored(spark, tmp_path, "reports/bronze_rows")) == [
        ("ACHE", 0, 0),
        ("GSK3B", 0, 3),
        ("MAPT", 0, 4),
    ]


def test_rejected_rows_are_quarantined_with_all_columns(spark, data, tmp_path):
    bioactivity.quarantine_silver_rejects(spark, data, tmp_path)
    assert stored(spark, tmp_path, "quarantine").columns == [
        *schemas.BRONZE.names,
        "reason",
    ]
    assert values(stored(spark, tmp_path, "reports/rejects")) == [
        ("GSK3B", "pchembl_missing", 1)
    ]


def test_probe_exports_all_columns_and_reports_unresolved_genes(spark, data, tmp_path):
    assert values(
        bioactivity.probe_gene(spark, data, tmp_path), "rank", "activity_id"
    ) == [(1, 1), (2, 5), (3, 6)]
    assert list(read_export(tmp_path, "gene_probes")[0]) == [
        "lookup_id",
        "rank",
        *schemas.ACTIVITY.names,
    ]
    assert values(stored(spark, tmp_path, "reports/unresolved_genes")) == [("nope", 1)]
    assert values(
        bioactivity.probe_gene(spark, data, gene="Gsk3b", size=2), "activity_id"
    ) == [1, 5]
    assert bioactivity.probe_gene(spark, data, gene="nope").isEmpty()


def test_consolidates_raw_files_and_writes_nothing_for_empty_directory(
    spark, data, tmp_path
):
    raw_dir = tmp_path / "raw"
    output = tmp_path / "out"
    raw_dir.mkdir()
    assert (
        archive.consolidate_raw_files(spark, data, output, raw_dir=str(raw_dir)).count()
        == 0
    )
    assert not output.exists()

    (raw_dir / "raw_mapt_a.csv").write_text(
        "molecule_chembl_id,standard_value,pchembl_value\nM1,>30,7\nM2,0,7\n"
    )
    reordered_header = "pchembl_value,document_year,molecule_chembl_id,standard_value"
    (raw_dir / "raw_ache_a.csv").write_text(f"{reordered_header}\n5,2013.0,M3,9\n")
    (raw_dir / "raw_other_a.csv").write_text(
        "molecule_chembl_id,standard_value,pchembl_value\nM4,1,1\n"
    )
    assert values(
        archive.consolidate_raw_files(spark, data, output, raw_dir=str(raw_dir))
    ) == [
        ("ACHE", "M3", "Sin nombre", 9.0, 5.0, 2013, None, "Media"),
        ("MAPT", "M1", "Sin nombre", 30.0, 7.0, 0, None, "Muy Alta"),
    ]
    assert len(read_export(output, "silver")) == 2

    (raw_dir / "raw_ache_b.csv").write_text(f"{reordered_header}\n5,,M1,9\n")
    archive.consolidate_raw_files(
        spark, data, output, raw_dir=str(raw_dir), ordered=True
    )
    assert [row["id_farmaco"] for row in read_export(output, "silver")] == [
        "M1",
        "M3",
        "M1",
    ]
    multitarget_df = bioactivity.load_and_mine_export(spark, str(output), output)
    assert values(multitarget_df) == [
        ("M1", 2, "['MAPT', 'ACHE']", 6.0, "Sin nombre", 2)
    ]


def test_target_track_publishes_every_output(spark, data, tmp_path):
    summary_df = targets.run_target_track(spark, data, tmp_path, table="top_targets")
    assert sorted(values(summary_df, "drug_rows")) == [0, 0, 0, 2]
    assert {
        row["target_id"]: row["category"]
        for row in read_export(tmp_path, "classified_targets")
    } == {
        "G1": target_operators.GENETIC,
        "G2": target_operators.CLINICAL,
        "G3": target_operators.LITERATURE,
        "G4": target_operators.UNDER_INVESTIGATION,
    }
    assert [row["trial_status"] for row in read_export(tmp_path, "drug_landscape")] == [
        "Unknown"
    ] * 2
    top_targets = read_export(tmp_path, "top_targets")
    assert [row["ensembl_id"] for row in top_targets] == ["G1", "G2", "G3", "G4"]
    assert top_targets[0]["raw_datatype_scores"] == "{'literature': 0.5}"
    assert spark.table("top_targets").count() == 4
    assert values(stored(spark, tmp_path, "reports/unanswered_diseases")) == [
        ("D2", "not_found")
    ]


@pytest.mark.parametrize(
    "job",
    [targets.discover_targets, targets.export_top_targets, targets.run_target_track],
)
def test_strict_mode_raises_before_publishing(spark, data, tmp_path, job):
    with pytest.raises(UnusableResponseError, match="D2"):
        job(spark, data, tmp_path, strict=True)
    assert not (tmp_path / "exports").exists()


def test_unusable_responses_are_quarantined_with_their_bodies(spark, data, tmp_path):
    with pytest.raises(UnusableResponseError):
        ingest.check_responses(spark, data, tmp_path, strict=True)
    assert values(
        stored(spark, tmp_path, "unusable_responses"), "request_key", "status", "body"
    ) == [
        ("D1", "failed", None),
        ("D2", "not_found", '{"data": {"disease": null}}'),
        ("G2", "failed", ""),
    ]


def test_worklist_is_stored_as_requests(spark, data, tmp_path):
    worklist_df = ingest.drug_refetch_worklist(spark, data, tmp_path)
    assert values(worklist_df, "reason") == ["failed", "never_fetched", "never_fetched"]
    assert values(stored(spark, tmp_path, "drug_requests"), "request_key") == [
        "G2",
        "G3",
        "G4",
    ]


def test_cli_passes_options_and_writes_results(spark, data, tmp_path, capsys):
    cli.main(
        ["mine_multitarget", data, "--output-dir", str(tmp_path), "--by", "targets"]
    )
    assert "['MAPT', 'GSK3B']" in capsys.readouterr().out
    assert len(read_export(tmp_path, "multitarget")) == 1
    cli.main(["count_rows", data, "--output-dir", str(tmp_path)])
    assert values(stored(spark, tmp_path, "count_rows")) == [(6,)]
