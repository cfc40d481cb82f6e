"""Generate small random versions of all landing tables, with ties, duplicates, missing values and skewed keys.

All data here, including the malformed numbers and response bodies, is synthetic test data.
"""

import csv
import io
import random

from assaylake.operators.silver import SILVER_INPUTS
from assaylake.operators.targets import DATATYPES
from tests.builders import activity, association_body, drug, drug_body, response, update

# The last two sort differently by code point than by UTF-16 code unit.
MOLECULES = [f"M{i}" for i in range(45)] + ["m1", " M1", "M～", "M😀"]
TARGETS = [f"T{i}" for i in range(1, 8)]
GENES = [f"G{i}" for i in range(14)] + ["G～", "G😀"]
NUMBERS = [
    ">7.5",
    "6.1 nM",
    "-5.2",
    "1e-05",
    "1,250",
    "6.1.2",
    ".5",
    "7.",
    "n.d.",
    "NaN",
    "0",
    "１２",
    " 5 ",
    "",
    None,
]
YEARS = [
    "2013",
    "2013.7",
    " 2016 ",
    "2021",
    "2022",
    "-3",
    "+2019",
    "2e3",
    "99999999999",
    "in press",
    "",
    None,
]
TEXTS = [
    'say "hi", twice',
    "two\nlines",
    "a\r\nb",
    "back\\",
    " padded ",
    "NA",
    "😀",
    "#1",
    '""',
    "",
    None,
]
SCORES = [
    0.0,
    0.0005,
    0.00005,
    1e-11,
    0.0625,
    0.0995,
    0.3,
    0.3004,
    0.3005,
    0.4,
    0.4005,
    0.12345,
    0.5,
    1,
    None,
]
DATASOURCES = ["ot_genetics_portal", "gene_burden", "known_drug", "europepmc", "other"]
UNUSABLE_BODIES = [
    None,
    "",
    "<html>away</html>",
    '{"data": null, "errors": [{"message": "no"}]}',
    '{"data": {"disease": null, "target": null}}',
    '{"data": {}}',
    '{"data": {"disease": 5, "target": []}}',
    '{"data": {"disease": {}, "target": {}}',
    '{"data": {"disease": {}, "target": {}}} and more',
    '[{"data": {"disease": {}, "target": {}}}]',
    '{"data": {"disease": {}, "target": {}}}, "errors": []',
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return unordered rows by table name for every table except the recorded-reply tables."""
    rng = random.Random(seed)
    targets_by_label = {
        "ZED": "T1",
        "ALPHA": "T2",
        "B_2": "T3",
        "007": "T4",
        "ZEDL": "T1",
        "GONE": "T5",
        "NONE": "T99",
    }
    genes = ["ZED", "zed", "ALPHA", "Alpha", "B_2", "SG1", "sg2", "ÉTÉ", "", None]
    activities = [_activity(rng, i) for i in range(900)]
    updates = [
        update(
            i,
            rng.randrange(40),
            _activity(rng, _hot(rng, range(0, 960, 8))),
            rng.random() < 0.2,
        )
        for i in range(240)
    ]
    ids_to_withdraw = {
        row["activity_id"]
        for row in activities + updates
        if row["target_chembl_id"] == targets_by_label["GONE"]
    }
    updates += [
        update(1000 + activity_id, 99, activity(activity_id), withdrawn=True)
        for activity_id in sorted(ids_to_withdraw)
    ]
    return {
        "activities": _with_duplicates(rng, activities),
        "activity_updates": _with_duplicates(rng, updates),
        "panel": [
            {"panel_pos": 5 * pos, "diana_objetivo": label, "target_chembl_id": target}
            for pos, (label, target) in enumerate(targets_by_label.items())
        ][::-1],
        "gene_panel": [
            {"diana_objetivo": label, "ensembl_id": gene}
            for label, gene in {
                "ZED": "G1",
                "ZEDL": "G1",
                "ALPHA": "G2",
                "B_2": "G404",
            }.items()
        ],
        "target_dictionary": [
            {
                "pos": 50 - pos,
                "target_chembl_id": rng.choice(TARGETS),
                "target_gene_name": rng.choice(genes),
            }
            for pos in range(24)
        ],
        "gene_lookups": [
            {
                "lookup_id": i,
                "gene_name": _hot(rng, [None, "zed ", "été", "nope", *genes]),
            }
            for i in range(50)
        ],
        "raw_exports": _raw_files(rng),
        "association_responses": _responses(
            rng, [f"D{i}" for i in range(25)], _association_body
        ),
        "drug_responses": _responses(rng, GENES[:13], _drug_body),
    }


def _hot(rng: random.Random, choices):
    """Simulate a hot key: return the first choice a third of the time, otherwise sample uniformly."""
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _maybe_edge_case(rng: random.Random, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 12
    return rng.sample(all_rows, len(all_rows))


def _activity(rng: random.Random, activity_id: int) -> dict:
    molecule = _hot(rng, MOLECULES)
    base_smiles = rng.choice(
        [
            "Cc1ccc2nc(sc2c1)C(=O)N1CCOC(C1)/C=C\\c1ccccc1",
            "OC(=O)c1cnc(s1)N1CCN(CC1)c1ncccn1",
        ]
    )
    efficiency = {
        "bei": "9.10",
        "le": None,
        "lle": rng.choice(["1.5", "-2", "3.25", "+1", "2.", None]),
        "sei": "6",
    }
    return activity(
        activity_id,
        _maybe_edge_case(rng, molecule, ["", None, f"rare{activity_id}"]),
        _maybe_edge_case(
            rng, _hot(rng, TARGETS), ["", None, f"T{10 + activity_id % 9}"]
        ),
        _maybe_edge_case(
            rng,
            rng.choice(["4.1", "4.99", "5", "5.1", "6.1", "6.99", "7", "7.0", "8.1"]),
            NUMBERS,
        ),
        standard_type=_maybe_edge_case(rng, "IC50", ["ic50", "Ki", None]),
        standard_units=_maybe_edge_case(rng, "nM", ["uM", "pM", "M", "NM", None]),
        standard_value=_maybe_edge_case(
            rng, rng.choice(["100", "100.0", "0.1"]), NUMBERS
        ),
        standard_relation=_maybe_edge_case(rng, "=", [">", "", None]),
        molecule_pref_name=rng.choice(TEXTS),
        parent_molecule_chembl_id=_maybe_edge_case(
            rng, molecule, ["", None, "P" + molecule[-1]]
        ),
        canonical_smiles=_maybe_edge_case(
            rng, base_smiles + molecule, ["", None, "CCO" + molecule, molecule[-1]]
        ),
        assay_chembl_id=_maybe_edge_case(
            rng, _hot(rng, ["A1", "A2", "A3", "a1"]), ["", None, f"A{activity_id}"]
        ),
        assay_description=rng.choice(TEXTS),
        assay_variant_mutation=rng.choice([None, None, None, "", "V1A", "v1a"]),
        document_chembl_id=rng.choice(["DOC1", "DOC2", "DOC3", "", None]),
        document_journal=rng.choice(["J", "j", "", None]),
        document_year=rng.choice(YEARS),
        data_validity_comment=_maybe_edge_case(rng, None, ["", "doubtful"]),
        potential_duplicate=rng.choice([0, 0, 1, None]),
        src_id=rng.choice([1, 2, None]),
        target_organism=rng.choice(["human", "human", "rat", "Human", "", None]),
        target_pref_name=rng.choice(["Kinase", "kinase", "", None]),
        ligand_efficiency=_maybe_edge_case(rng, efficiency, [None]),
    )


def _raw_files(rng: random.Random) -> list[dict]:
    columns = [
        "activity_id",
        "assay_description",
        "ligand_efficiency",
        "curator_note",
        "toid",
        *SILVER_INPUTS,
    ]
    file_names = [
        f"raw_{label}_b{batch}.csv"
        for label in ("zed", "alpha", "b_2", "ZED", "b", "off")
        for batch in range(3)
    ]
    files = [{"file_name": "raw_007_b0.csv", "content": ""}]
    for file_name in [*file_names, "raw_zed_b0.csv.bak", "notes.csv"]:
        buffer = io.StringIO()
        header = rng.sample(columns, rng.choice([9, 11, 11]))
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        for i in range(rng.choice([0, 5, 20])):
            writer.writerow({**_activity(rng, i), "curator_note": rng.choice(TEXTS)})
        files.append({"file_name": file_name, "content": buffer.getvalue()})
    return files


def _responses(rng: random.Random, keys: list[str], make_body) -> list[dict]:
    time_offsets = [0, 10, 30, 40, 41, 70, 1439, 1440, 43_240, 43_241]
    rows = [
        response(
            i,
            _hot(rng, keys),
            rng.choice(time_offsets),
            (
                UNUSABLE_BODIES[i // 4 % len(UNUSABLE_BODIES)]
                if i % 4 == 3
                else make_body(rng)
            ),
            attempts=rng.choice([1, 1, 3]),
        )
        for i in range(64)
    ]
    return _with_duplicates(rng, rows)


def _association_body(rng: random.Random) -> str:
    def make_score() -> float | None:
        return rng.choice([rng.random(), rng.choice(SCORES)])

    def make_scores(ids) -> list | None:
        scores = [
            {"id": rng.choice([*ids, None]), "score": make_score()}
            for _ in range(rng.randrange(7))
        ]
        return _maybe_edge_case(rng, scores, [None, [None, *scores]])

    def make_entry() -> dict | None:
        gene = _maybe_edge_case(
            rng, _hot(rng, GENES), [None, f"G{rng.randrange(100, 200)}"]
        )
        classes = rng.choice(
            [
                None,
                [],
                [None],
                [{"label": None}],
                [{"label": 'Enzyme "x"'}, {"label": "Other"}],
            ]
        )
        target = {
            "id": gene,
            "approvedSymbol": _maybe_edge_case(rng, f"S{gene}", [None, "", "zed"]),
            "targetClass": classes,
        }
        entry = {
            "score": make_score(),
            "target": _maybe_edge_case(
                rng, {**target, "approvedName": rng.choice(TEXTS)}, [None]
            ),
            "datasourceScores": make_scores(DATASOURCES),
            "datatypeScores": make_scores(DATATYPES),
        }
        return _maybe_edge_case(rng, entry, [None, {}])

    return association_body(
        _maybe_edge_case(
            rng,
            [make_entry() for _ in range(rng.choice([3, 20, 30, 30, 130]))],
            [None, []],
        )
    )


def _drug_body(rng: random.Random) -> str:
    base_id = rng.randrange(8)
    names = [f"DRUG{base_id}", f"drug{base_id}", f"DRUG{base_id + 1}", "", None]
    phases = [0.5, 1, 2, 3, 4, None]
    statuses = ["Completed", "Terminated", "Withdrawn", " ", "", None]
    entries = [
        _maybe_edge_case(
            rng,
            drug(rng.choice(names), rng.choice(phases), rng.choice(statuses)),
            [None, {"phase": 1}],
        )
        for _ in range(rng.choice([0, 1, 4, 12]))
    ]
    return drug_body(_maybe_edge_case(rng, entries, [None]))
