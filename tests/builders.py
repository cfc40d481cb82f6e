"""Builders for small test input tables. All ids, names and values are synthetic."""

import csv
import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake import schemas
from assaylake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Panel order is not alphabetical, and the last target has no data.
PANEL = [
    {"panel_pos": 0, "diana_objetivo": "MAPT", "target_chembl_id": "T1"},
    {"panel_pos": 1, "diana_objetivo": "GSK3B", "target_chembl_id": "T2"},
    {"panel_pos": 2, "diana_objetivo": "ACHE", "target_chembl_id": "T9"},
]


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append the rows to each named table as a new part file, and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))
        # Write and then rename atomically, since a running stream may be watching the directory.
        pq.write_table(table, table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def make_df(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples of several."""
    collected = sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()), key=repr
    )
    return [row[0] for row in collected] if len(columns) == 1 else collected


def read_export(output_dir: Path, name: str) -> list[dict]:
    """Read a CSV export's rows in file order without Spark, as an external consumer would."""
    rows = []
    for part in sorted((output_dir / "exports" / name).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def stored(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    """Read a Parquet dataset written by a job."""
    return spark.read.parquet(str(output_dir / name))


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the fixed test start time."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def activity(
    activity_id: int, molecule="M1", target="T1", pchembl="6.0", **columns
) -> dict:
    """Build a valid IC50 record, with ``columns`` overriding the defaults."""
    return {
        "activity_id": activity_id,
        "molecule_chembl_id": molecule,
        "target_chembl_id": target,
        "pchembl_value": pchembl,
        "standard_type": "IC50",
        "standard_units": "nM",
        "standard_value": "100.0",
        "standard_relation": "=",
        **columns,
    }


def with_sequential_ids(records: Sequence[dict]) -> list[dict]:
    """Return the records with sequential activity ids starting at 0."""
    return [{**record, "activity_id": index} for index, record in enumerate(records)]


def update(
    update_id: int, minutes: float, record: dict, withdrawn: bool = False
) -> dict:
    """Build an update event for ``record``."""
    return {
        "update_id": update_id,
        "fetched_at": at(minutes),
        "withdrawn": withdrawn,
        **record,
    }


def response(
    response_id: int, key: str, minutes: float, body: str | None, attempts: int = 1
) -> dict:
    """Build a row of a response table."""
    metadata = {
        "response_id": response_id,
        "request_key": key,
        "fetched_at": at(minutes),
    }
    return {**metadata, "body": body, "attempts": attempts}


def entry(
    target: str, score: float | None, datasource: dict | None = None, **datatype: float
) -> dict:
    """Build a target association entry."""
    return {
        "score": score,
        "target": {"id": target, "approvedSymbol": f"S{target}"},
        "datasourceScores": [
            {"id": name, "score": value} for name, value in (datasource or {}).items()
        ],
        "datatypeScores": [
            {"id": name, "score": value} for name, value in datatype.items()
        ],
    }


def association_body(entries: list | None) -> str:
    """Build a successful response body listing a disease's associated targets."""
    return json.dumps(
        {"data": {"disease": {"name": "Tést", "associatedTargets": {"rows": entries}}}}
    )


def drug(name: str | None, phase: float | None, status: str | None = None) -> dict:
    """Build a drug record."""
    return {
        "drug": {"name": name, "drugType": "Small molecule"},
        "phase": phase,
        "status": status,
    }


def drug_body(entries: list | None) -> str:
    """Build a successful response body listing a target's known drugs."""
    return json.dumps({"data": {"target": {"knownDrugs": {"rows": entries}}}})
