"""Schemas for the landing tables and the JSON documents they contain."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# The columns that identify a record's target and assay.
TARGET = "target_chembl_id"
ASSAY = "assay_chembl_id"


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to empty or duplicate column names. Names are compared case-insensitively, as in Spark."""
    unique_names: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


LIGAND_EFFICIENCY = record(bei=TEXT, le=TEXT, lle=TEXT, sei=TEXT)

# A bioactivity record as returned by the service. Measurements arrive as strings and are parsed in the silver layer.
ACTIVITY = record(
    activity_id=LONG,
    action_type=TEXT,
    activity_comment=TEXT,
    activity_properties=TEXT,
    assay_chembl_id=TEXT,
    assay_description=TEXT,
    assay_type=TEXT,
    assay_variant_accession=TEXT,
    assay_variant_mutation=TEXT,
    bao_endpoint=TEXT,
    bao_format=TEXT,
    bao_label=TEXT,
    canonical_smiles=TEXT,
    data_validity_comment=TEXT,
    data_validity_description=TEXT,
    document_chembl_id=TEXT,
    document_journal=TEXT,
    document_year=TEXT,
    ligand_efficiency=LIGAND_EFFICIENCY,
    molecule_chembl_id=TEXT,
    molecule_pref_name=TEXT,
    parent_molecule_chembl_id=TEXT,
    pchembl_value=TEXT,
    potential_duplicate=INT,
    qudt_units=TEXT,
    record_id=LONG,
    relation=TEXT,
    src_id=INT,
    standard_flag=INT,
    standard_relation=TEXT,
    standard_text_value=TEXT,
    standard_type=TEXT,
    standard_units=TEXT,
    standard_upper_value=TEXT,
    standard_value=TEXT,
    target_chembl_id=TEXT,
    target_organism=TEXT,
    target_pref_name=TEXT,
    target_tax_id=LONG,
    text_value=TEXT,
    toid=TEXT,
    type=TEXT,
    units=TEXT,
    uo_units=TEXT,
    upper_value=TEXT,
    value=TEXT,
)

UPDATE_METADATA = record(
    update_id=LONG, fetched_at=TimestampType(), withdrawn=BooleanType()
)

BRONZE = StructType([*ACTIVITY, *record(diana_objetivo=TEXT)])

SILVER = record(
    diana_objetivo=TEXT,
    id_farmaco=TEXT,
    nombre=TEXT,
    ic50_nm=DOUBLE,
    pchembl=DOUBLE,
    anio=INT,
    smiles=TEXT,
    nivel_potencia=TEXT,
)

RESPONSE = record(
    response_id=LONG,
    request_key=TEXT,
    fetched_at=TimestampType(),
    body=TEXT,
    attempts=INT,
    error=TEXT,
)

SCORE_LIST = ArrayType(record(id=TEXT, score=DOUBLE))

ASSOCIATION_ENTRY = record(
    score=DOUBLE,
    target=record(
        id=TEXT,
        approvedSymbol=TEXT,
        approvedName=TEXT,
        targetClass=ArrayType(record(label=TEXT)),
    ),
    datasourceScores=SCORE_LIST,
    datatypeScores=SCORE_LIST,
)

DRUG_ENTRY = record(
    drug=record(name=TEXT, drugType=TEXT, maximumClinicalTrialPhase=DOUBLE),
    phase=DOUBLE,
    status=TEXT,
)

RECORDED_REPLIES = ArrayType(record(http_status=INT, elapsed_ms=INT, body=TEXT))

TABLES = {
    "activities": ACTIVITY,
    "activity_updates": StructType([*UPDATE_METADATA, *ACTIVITY]),
    "raw_exports": record(file_name=TEXT, content=TEXT),
    "panel": record(panel_pos=LONG, diana_objetivo=TEXT, target_chembl_id=TEXT),
    "gene_panel": record(diana_objetivo=TEXT, ensembl_id=TEXT),
    "target_dictionary": record(pos=LONG, target_chembl_id=TEXT, target_gene_name=TEXT),
    "gene_lookups": record(lookup_id=LONG, gene_name=TEXT),
    "association_responses": RESPONSE,
    "drug_responses": RESPONSE,
    "service_requests": record(
        request_id=LONG, request_key=TEXT, replies=RECORDED_REPLIES
    ),
    "activity_pages": record(
        request_id=LONG,
        release_id=LONG,
        target_chembl_id=TEXT,
        page_offset=INT,
        replies=RECORDED_REPLIES,
    ),
    "disease_pages": record(
        request_id=LONG, request_key=TEXT, page_index=INT, replies=RECORDED_REPLIES
    ),
}
