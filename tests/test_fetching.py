"""Test request retries, restarts and pagination. All responses are mocked; no network calls are made."""

import io
import json
import time
import tracemalloc
import urllib.error
import urllib.request
from collections import Counter
from pathlib import Path
from threading import get_ident
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from assaylake import schemas
from assaylake.operators.silver import SILVER_INPUTS
from assaylake.plans.bioactivity.jobs import mine_multitarget
from assaylake.plans.ingest import jobs, landing
from assaylake.plans.revisions.jobs import target_rank_changes
from assaylake.plans.targets.jobs import discover_drug_landscape
from assaylake.sources import transports
from assaylake.sources.fetcher import Fetcher, FetchError
from assaylake.sources.transports import (
    STRICT_POLICY,
    TOLERANT_POLICY,
    RetryPolicy,
    http_transport,
    replay_transport,
    send_with_retries,
)
from assaylake.sources.workspace import Workspace
from tests.builders import (
    PANEL,
    activity,
    association_body,
    drug,
    drug_body,
    entry,
    make_df,
    stored,
    values,
    write_tables,
)

NO_PAUSE_POLICY = RetryPolicy(pause_seconds=0)


def reply(status=200, elapsed=10, body="{}") -> dict:
    return {"http_status": status, "elapsed_ms": elapsed, "body": body}


def make_logging_transport(log_path: Path, handler):
    """Return a transport that logs each request's key and partition ID to a file."""

    def transport(request, attempt, timeout):
        with log_path.open("a") as log_file:
            log_file.write(
                f"{request['request_key']} {TaskContext.get().partitionId()}\n"
            )
        return handler(request)

    return transport


def count_sent_requests(log_path: Path) -> Counter:
    return Counter(line.split()[0] for line in log_path.read_text().splitlines())


def try_parse_json(body: str | None) -> object:
    """Return the parsed body, or ``NotImplemented`` if it is not valid JSON."""
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return NotImplemented


def expected_outcome(responses: list | None) -> tuple[int, bool, str | None]:
    """Return the expected ``(attempts, succeeded, body)`` for a request's recorded responses."""
    for attempt, response in enumerate((responses or [])[:3], 1):
        if (
            response
            and None not in response.values()
            and try_parse_json(response["body"]) is not NotImplemented
        ):
            if response["http_status"] < 400 and response["elapsed_ms"] <= 30_000:
                return attempt, True, response["body"]
    return 3, False, None


def parse_activities(body: str | None) -> list | None:
    parsed = try_parse_json(body)
    return (
        parsed["activities"]
        if isinstance(parsed, dict) and isinstance(parsed.get("activities"), list)
        else None
    )


def expected_fields(record: dict, *field_names: str) -> tuple:
    """Return the given fields as stored in the landing layer, followed by the lipophilic efficiency."""
    year = record.get("document_year")
    normalized = {**record, "document_year": year if year is None else str(year)}
    return *map(normalized.get, field_names), (
        record.get("ligand_efficiency") or {}
    ).get("lle")


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_requests(spark, count: int):
    return make_df(
        spark,
        [(i, f"k{i}") for i in range(count)],
        "request_id long, request_key string",
    )


@pytest.mark.parametrize(
    ("replies", "attempts", "succeeded"),
    [
        ([reply(399, 30_000, '{"errors": []}')], 1, True),
        ([reply(500), reply(elapsed=30_001), reply()], 3, True),
        ([None, reply(body="null")], 2, True),
        ([reply(400), reply(None), reply(elapsed=None), reply()], 3, False),
        ([reply(body=None), reply(body='{"cut'), reply(body="NaN")], 3, False),
        ([reply(body=""), reply(body="{} {}")], 3, False),
        (None, 3, False),
    ],
)
def test_retries_stop_at_first_success_or_third_attempt(replies, attempts, succeeded):
    outcome = send_with_retries({"replies": replies}, replay_transport, NO_PAUSE_POLICY)
    assert (outcome["attempts"], outcome["succeeded"]) == (attempts, succeeded)
    assert (outcome["error"] is None) == (outcome["body"] is not None) == succeeded


def test_sleeps_after_each_failed_attempt(monkeypatch):
    delays = []
    monkeypatch.setattr(transports.time, "sleep", delays.append)
    send_with_retries(
        {"replies": [reply(500), reply(500), reply()]},
        replay_transport,
        TOLERANT_POLICY,
    )
    assert delays == [1, 1]


def test_http_transport_posts_payloads_and_returns_error_statuses(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.get_method() == "GET":
            raise urllib.error.HTTPError(request.full_url, 503, "away", {}, None)
        response = io.BytesIO(request.data + f" within {timeout}".encode())
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_transport({"url": "https://example.org", "payload": "é"}, 1, 30) == (
        200,
        "é within 30",
    )
    assert http_transport({"url": "https://example.org"}, 1, 30) == (503, None)


def test_fetch_outcomes_match_recorded_responses(spark, sample_dir):
    requests = read_table_rows(sample_dir, "service_requests")
    expected = [
        (row["request_id"], row["request_key"], *expected_outcome(row["replies"]))
        for row in requests
    ]
    assert values(jobs.fetch_responses(spark, sample_dir).drop("error")) == sorted(
        expected, key=repr
    )


def test_restart_sends_only_new_requests_within_concurrency_limit(spark, tmp_path):
    log_path = tmp_path / "journal"
    store_dir = str(tmp_path / "store")
    transport = make_logging_transport(
        log_path, lambda request: (500 if request["request_id"] == 3 else 200, "{}")
    )
    fetcher = Fetcher(transport, NO_PAUSE_POLICY, concurrency=2, requests_per_commit=10)
    fetcher.fetch(make_requests(spark, 20), store_dir)
    assert len(list(Path(store_dir).glob("part-*"))) == 4
    assert fetcher.fetch(make_requests(spark, 25), store_dir).count() == 25
    assert count_sent_requests(log_path) == {
        f"k{i}": 3 if i == 3 else 1 for i in range(25)
    }
    assert {line.split()[1] for line in log_path.read_text().splitlines()} == {"0", "1"}


def test_strict_mode_raises_on_failure_and_resumes_from_failed_request(spark, tmp_path):
    log_path = tmp_path / "journal"
    store_dir = str(tmp_path / "store")
    requests_df = make_requests(spark, 9)
    failing_transport = make_logging_transport(
        log_path, lambda request: (500 if request["request_id"] == 3 else 200, "{}")
    )
    with pytest.raises(FetchError, match="k3.*500"):
        Fetcher(failing_transport, STRICT_POLICY, concurrency=2).fetch(
            requests_df, store_dir
        )
    result_df = Fetcher(
        make_logging_transport(log_path, lambda request: (200, "{}")),
        STRICT_POLICY,
        concurrency=2,
    ).fetch(requests_df, store_dir)
    assert values(result_df, "succeeded") == [True] * 9
    assert count_sent_requests(log_path) == {
        f"k{i}": 2 if i == 3 else 1 for i in range(9)
    }


def test_job_supports_custom_transport_and_concurrency_above_core_count(
    spark, tmp_path
):
    def slow_transport(request, attempt, timeout):
        time.sleep(0.05)
        return 200, json.dumps([TaskContext.get().partitionId(), get_ident()])

    concurrency = 3 * spark.sparkContext.defaultParallelism
    data_dir = write_tables(
        tmp_path,
        service_requests=[
            {"request_id": n, "request_key": "k"} for n in range(10 * concurrency)
        ],
    )
    assert (
        len(
            set(
                values(
                    jobs.fetch_responses(
                        spark,
                        data_dir,
                        transport=slow_transport,
                        concurrency=concurrency,
                    ),
                    "body",
                )
            )
        )
        == concurrency
    )


def test_fetcher_memory_is_bounded_with_large_response_bodies():
    responses = [
        {"http_status": 200, "elapsed_ms": 1, "body": json.dumps("x" * 500_000)}
    ]
    batch = pa.RecordBatch.from_pylist(
        [
            {"request_id": n, "request_key": "k", "replies": responses}
            for n in range(100)
        ]
    )
    fake_df = SimpleNamespace(
        mapInArrow=lambda function, schema: function(iter([batch]))
    )
    tracemalloc.start()
    try:
        results = Fetcher(replay_transport, NO_PAUSE_POLICY)._send_all(
            fake_df, threads=2
        )
        succeeded_ids = [
            key
            for result in results
            for key in result.filter(result["succeeded"])["request_id"].to_pylist()
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(succeeded_ids) == list(range(100))
    assert peak_bytes < 10_000_000


def test_recorded_listings_are_ingested_only_if_all_pages_succeed(spark, sample_dir):
    recorded_pages = sorted(
        read_table_rows(sample_dir, "activity_pages"),
        key=lambda page: page["request_id"],
    )
    responses = {
        (row["release_id"], row["target_chembl_id"], row["page_offset"]): row["replies"]
        for row in recorded_pages
    }
    expected = []
    for panel_row in read_table_rows(sample_dir, "panel"):
        label, target = panel_row["diana_objetivo"], panel_row["target_chembl_id"]
        for release in {
            release for release, page_target, _ in responses if page_target == target
        }:
            first_body = expected_outcome(responses.get((release, target, 0)))[2]
            total = (
                parse_activities(first_body)
                and json.loads(first_body)["page_meta"]["total_count"]
            )
            pages = {
                offset: expected_outcome(responses.get((release, target, offset)))
                for offset in range(0, total or 1, 20)
            }
            if all(parse_activities(body) is not None for _, _, body in pages.values()):
                expected += [
                    (
                        label,
                        release,
                        pos,
                        attempts,
                        *expected_fields(record, "activity_id", *SILVER_INPUTS),
                    )
                    for offset, (attempts, _, body) in pages.items()
                    for pos, record in enumerate(parse_activities(body), offset)
                ]
    assert (
        values(jobs.fetch_activities_live(spark, sample_dir))
        == sorted(expected, key=repr)
        != []
    )


def test_pagination_resumes_at_failed_page_and_failed_refresh_keeps_existing_rows(
    spark, tmp_path
):
    api_data = {
        "T1": [activity(i, target_tax_id="9606", document_year=2013) for i in range(7)],
        "T2": [activity(i, target="T2") for i in range(10, 13)],
        "T9": [],
    }

    def fake_api(request):
        params = {
            name: value
            for name, [value] in parse_qs(urlsplit(request["url"]).query).items()
        }
        assert (params["standard_type"], params["standard_units"]) == ("IC50", "nM")
        records = api_data[params["target_chembl_id"]]
        start = int(params["offset"])
        page = records[start : start + int(params["limit"])]
        return 200, json.dumps(
            {"activities": page, "page_meta": {"total_count": len(records)}}
        )

    def flaky_api(request):
        return (502, None) if request["request_key"] == "1@T1@3" else fake_api(request)

    def ingest(handler, refresh: bool = False):
        fetcher = Fetcher(
            make_logging_transport(log_path, handler), NO_PAUSE_POLICY, concurrency=2
        )
        return landing.land_activities(
            Workspace(spark, output_dir), panel_df, listings_df, fetcher, 3, refresh
        )

    log_path = tmp_path / "journal"
    output_dir = tmp_path / "out"
    panel_df = make_df(
        spark, [*PANEL, {**PANEL[1], "diana_objetivo": "TWIN"}], schemas.TABLES["panel"]
    )
    listings_df = make_df(
        spark,
        [(1, target) for target in [*api_data, "off"]],
        "release_id long, target_chembl_id string",
    )
    assert values(ingest(flaky_api), "activity_id") == [10, 10, 11, 11, 12, 12]
    assert values(stored(spark, output_dir, "reports/failed_listings")) == [
        (1, "T1", 3, "OSError: HTTP status 502")
    ]

    assert values(
        ingest(fake_api), "activity_id", "pos", "target_tax_id", "document_year"
    )[-1] == (6, 6, 9606, "2013")
    assert count_sent_requests(log_path) == {
        "1@T1@0": 1,
        "1@T1@3": 4,
        "1@T1@6": 1,
        "1@T2@0": 1,
        "1@T9@0": 1,
    }

    api_data["T2"].pop()
    assert values(ingest(flaky_api, refresh=True), "activity_id") == [10, 10, 11, 11]
    assert values(stored(spark, output_dir, "reports/landed_rows")) == [
        ("ACHE", 0),
        ("GSK3B", 2),
        ("MAPT", 7),
        ("TWIN", 2),
    ]
    assert sorted(
        values(stored(spark, output_dir, "activities.parquet"), "activity_id")
    ) == [*range(7), 10, 11]


def test_refresh_preserves_other_releases_in_same_label_partition(spark, tmp_path):
    def ingest(releases: list[int], size: int):
        def fake_transport(request, attempt, timeout):
            return 200, json.dumps(
                {
                    "activities": [
                        activity(10 * request["release_id"] + n) for n in range(size)
                    ]
                }
            )

        listings_df = make_df(
            spark,
            [(release, "T1") for release in releases],
            "release_id long, target_chembl_id string",
        )
        fetcher = Fetcher(fake_transport, NO_PAUSE_POLICY, concurrency=1)
        return landing.land_activities(
            Workspace(spark, tmp_path), panel_df, listings_df, fetcher, refresh=True
        )

    panel_df = make_df(spark, PANEL, schemas.TABLES["panel"])
    layer_dir = tmp_path / "landed_activities"
    # A layer that is still partitioned by release is migrated to the current layout.
    legacy_df = make_df(
        spark,
        [(0, "MAPT", 0), (1, "ACHE", 0)],
        "activity_id long, diana_objetivo string, release_id long",
    )
    legacy_df.write.parquet(
        str(layer_dir), partitionBy=["diana_objetivo", "release_id"]
    )
    ingest([1, 2], size=2)
    assert values(ingest([2], size=1), "activity_id") == [20]
    assert sorted(
        values(stored(spark, tmp_path, "landed_activities"), "activity_id")
    ) == [0, 1, 10, 11, 20]
    assert not [path for path in layer_dir.glob("*/*") if path.is_dir()]


def test_default_study_download_creates_usable_data_directory(spark, tmp_path):
    def fake_transport(request, attempt, timeout):
        key = request["request_key"]
        if request["payload"]:
            return 200, (
                association_body([entry("G1", 0.5)])
                if key.startswith("MONDO")
                else drug_body([])
            )
        target = request["target_chembl_id"]
        return 200, json.dumps(
            {
                "activities": [
                    activity(int(target.removeprefix("CHEMBL")), target=target)
                ]
            }
        )

    study_dir = str(tmp_path / "study")
    assert (
        jobs.fetch_activities_live(
            spark, study_dir, study_dir, transport=fake_transport, concurrency=1
        ).count()
        == 4
    )
    assert values(mine_multitarget(spark, study_dir), "lista_dianas") == [
        "['ACHE', 'BACE1', 'MAPT', 'GSK3B']"
    ]
    outcomes_df = jobs.fetch_evidence_live(
        spark, study_dir, study_dir, transport=fake_transport, concurrency=1
    )
    assert values(outcomes_df) == [
        ("association", "MONDO_0004975", "ok", 1),
        ("drug", "G1", "ok", 0),
    ]


def test_disease_ingestion_is_all_or_nothing_and_later_runs_append(spark, tmp_path):
    api_data = {
        "D1": [entry(f"G{i}", i / 1000) for i in range(250)],
        "D2": [entry("G249", 0.7)],
    }

    def fake_api(request):
        payload = json.loads(request["payload"])
        query = payload["query"]
        key = payload["variables"]["key"]
        assert query.count("{") == query.count("}")
        if "target(ensemblId: $key)" in query:
            return 200, drug_body([drug("X", 4)] if key == "G249" else [])
        start = 100 * int(query.partition("index: ")[2][0])
        entries = api_data.get(key, api_data["D1"])
        listing = {"count": len(entries), "rows": entries[start : start + 100]}
        disease = (
            None
            if key == "unknown"
            else {"name": 'A "b"', "associatedTargets": listing}
        )
        return 500 if (key, start) == ("torn", 100) else 200, json.dumps(
            {"data": {"disease": disease}}
        )

    def ingest(*diseases: str | None, drug_depth: int = 0) -> None:
        diseases_df = make_df(
            spark, [(disease,) for disease in diseases], "disease_id string"
        )
        landing.land_evidence(
            workspace,
            diseases_df,
            Fetcher(make_logging_transport(log_path, fake_api), NO_PAUSE_POLICY, 2),
            100,
            drug_depth,
        )

    log_path = tmp_path / "journal"
    workspace = Workspace(spark, tmp_path / "out")
    ingest("D1", "D2", "D2", "torn", "unknown", None)
    assert {
        key: count for key, count in count_sent_requests(log_path).items() if count > 1
    } == {"torn@100": 3}
    api_data["D2"] = [entry("G249", 0.7), entry("G7", 0.8)]
    ingest("D2", drug_depth=1)
    assert {
        key: count for key, count in count_sent_requests(log_path).items() if count > 1
    } == {"torn@100": 3, "D2@0": 2, "G7": 2}

    associations_df = jobs.scan_associations(spark, workspace.root)
    assert set(
        values(associations_df, "disease_id", "disease_name", "pos", "target_id")
    ) == {
        (key, 'A "b"', pos, record["target"]["id"])
        for key in api_data
        for pos, record in enumerate(api_data[key])
    }
    invalid_df = jobs.check_responses(spark, workspace.root).filter("status != 'ok'")
    assert values(invalid_df, "request_key", "status") == [
        ("torn", "failed"),
        ("unknown", "not_found"),
    ]
    assert values(discover_drug_landscape(spark, workspace.root), "disease_id") == [
        "D1",
        "D2",
    ]
    rank_changes_df = target_rank_changes(spark, workspace.root)
    assert values(rank_changes_df, "target_id", "movement") == [
        ("G249", "down"),
        ("G7", "entered"),
    ]


def test_recorded_diseases_are_ingested_with_all_entries(spark, sample_dir):
    recorded_pages = sorted(
        read_table_rows(sample_dir, "disease_pages"),
        key=lambda page: page["request_id"],
    )
    bodies = {
        (page["request_key"], page["page_index"]): expected_outcome(page["replies"])[2]
        for page in recorded_pages
    }

    def get_page(disease: str, index: int) -> dict:
        node = json.loads(bodies.get((disease, index)) or "{}")
        for field in ("data", "disease", "associatedTargets"):
            node = node.get(field) or {}
        return node

    counts = {disease: get_page(disease, 0).get("count", 0) for disease, _ in bodies}
    expected = {
        key: n
        for key, n in counts.items()
        if n and all(get_page(key, start // 100) for start in range(0, n, 100))
    }
    result_df = jobs.fetch_evidence_live(spark, sample_dir).filter(
        "kind = 'association' AND entries > 0"
    )
    assert dict(values(result_df, "request_key", "entries")) == expected
    assert max(expected.values()) > 100


def test_json_import_keeps_latest_version_of_each_activity(spark, sample_dir):
    pages = sorted(
        read_table_rows(sample_dir, "activity_pages"),
        key=lambda page: page["request_id"],
    )
    bodies = [
        response["body"]
        for page in pages
        for response in page["replies"] or []
        if response
    ]
    records = [
        record
        for body in bodies
        for record in parse_activities(body) or []
        if record.get("activity_id") is not None
    ]
    latest = {record["activity_id"]: record for record in records}
    counts = Counter(r["activity_id"] for r in records)
    result_df = jobs.import_activity_json(spark, sample_dir)
    expected = [
        (*expected_fields(record, *result_df.columns[:-2]), counts[key])
        for key, record in latest.items()
    ]
    assert values(result_df) == sorted(expected, key=repr)


def test_json_directory_import_quarantines_malformed_files_and_records(spark, tmp_path):
    initial = [activity(1, canonical_smiles="C"), activity(2, ""), None, 5, [1]]
    initial += [{"activity_id": "3"}, {"activity_id": 1.5}]
    updates = [
        {
            "activity_id": 1,
            "unknown": {},
            "ligand_efficiency": {"lle": "-3"},
            "molecule_chembl_id": 'é"\n😀',
        }
    ]
    files = {
        "a": json.dumps({"activities": initial}, indent=1),
        "b": json.dumps({"activities": updates, "page_meta": 7}),
    }
    malformed = {
        "c": files["a"][:-1],
        "d": '{"activities": {}}',
        "e": '[{"activities": []}]',
        "f": files["a"] * 2,
    }
    (tmp_path / "saved").mkdir()
    for name, text in {**files, **malformed, "g": '{"activities": []}'}.items():
        (tmp_path / "saved" / f"{name}.json").write_text(text)

    result_df = jobs.import_activity_json(
        spark, str(tmp_path), tmp_path, json_dir=str(tmp_path / "saved")
    )
    columns = ["activity_id", "molecule_chembl_id", "canonical_smiles", "lle", "copies"]
    assert values(result_df, *columns) == [
        (1, 'é"\n😀', None, "-3", 2),
        (2, "", None, None, 1),
    ]
    assert stored(spark, tmp_path, "activities.parquet").schema == schemas.ACTIVITY
    assert values(stored(spark, tmp_path, "unreadable_files"), "file_name") == [
        f"{name}.json" for name in malformed
    ]
    assert values(stored(spark, tmp_path, "records_without_id"), "pos") == [
        2,
        3,
        4,
        5,
        6,
    ]
