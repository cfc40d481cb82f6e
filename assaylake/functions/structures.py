"""Functions for chemical structures in SMILES notation.

Spark tokenizes the strings. Each task then processes a batch of molecules as a single graph stored in flat arrays.
Atoms are identified by token index, and each bond is an array column holding its two atoms and its bond order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from assaylake.arrays import (
    sizes_to_offsets,
    count_true,
    is_first,
    parent_indices,
    concat_ranges,
    mix64,
    struct_array,
)
from assaylake.distributed.components import merge_roots
from assaylake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

FRAGMENT_LENGTH = 4
OVERLAPPING_FRAGMENTS = f"(?s)(?=(.{{{FRAGMENT_LENGTH}}}))."

_BRACKET_ATOM = r"\[\d*([A-Z][a-z]?|se|as|[bcnops*])[^\]]*\]"
_PLAIN_ATOM = r"(Cl|Br|[BCNOPSFIbcnops*])"
_PARSABLE_SMILES = r"\A(?:\[[A-Za-z*]{1,2}\]|%\d\d|[\d().=#$:/\\-])*+\z"
_TOKEN = r"[A-Za-z*]+|(?<=%)\d\d|[^\[\]%]"
_BOND_ORDERS = {"-": 1, ":": 1, "/": 1, "\\": 1, "=": 2, "#": 3, "$": 4}
_NON_ATOM_SYMBOLS = {"(", ")", ".", *_BOND_ORDERS}


def fragments(smiles: Column) -> Column:
    """Return the distinct character 4-grams of the full SMILES string."""
    return array_distinct(regexp_extract_all(smiles, lit(OVERLAPPING_FRAGMENTS), 1))


def ring_scaffold(smiles: Column) -> Column:
    """Extract a structure's scaffold: its ring systems and linkers (Bemis and Murcko 1996).

    Returns a struct of ``scaffold_id``, ``rings`` and ``atoms``, all null for acyclic or unparsable structures.
    The id is independent of atom order, side chains, salts, charges and stereochemistry.
    Aromatic rings must be written in lowercase, as in canonical SMILES.
    """
    elements_only = regexp_replace(smiles, f"{_BRACKET_ATOM}|{_PLAIN_ATOM}", "[$1$2]")
    parsable_smiles = coalesce(
        regexp_extract(elements_only, _PARSABLE_SMILES, 0), lit("")
    )
    tokens = regexp_extract_all(parsable_smiles, lit(_TOKEN), 0)
    return arrow_udf(_compute_scaffolds, "scaffold_id string, rings int, atoms int")(
        tokens
    )


def _compute_scaffolds(structures: pa.Array) -> pa.Array:
    mol_ids = parent_indices(structures.value_lengths().to_numpy())
    tokens = structures.flatten().dictionary_encode()
    vocab = tokens.dictionary.to_pylist()
    codes = tokens.indices.to_numpy()
    symbols = np.array([int.from_bytes(token.encode()) for token in vocab], np.uint64)[
        codes
    ]
    # Token types: "0" for a ring closure number, "A" for an atom, otherwise the symbol itself.
    token_types = np.array(
        [
            "0" if token.isdigit() else token if token in _NON_ATOM_SYMBOLS else "A"
            for token in vocab
        ],
        "S1",
    )[codes]
    bond_orders = np.array([_BOND_ORDERS.get(token, 1) for token in vocab], np.int64)[
        codes
    ]

    bonds = _prune_side_chains(
        _parse_bonds(mol_ids, token_types, symbols, np.roll(bond_orders, 1)), mol_ids
    )
    bonds = np.hstack([bonds, bonds[[1, 0, 2]]])
    bonds = bonds[:, np.argsort(bonds[0])]
    component_ids = merge_roots(np.arange(len(mol_ids)), bonds[0], bonds[1])
    components, atom_counts = np.unique(
        component_ids[bonds[0][is_first(bonds[0])]], return_counts=True
    )
    ring_counts = (
        np.bincount(component_ids[bonds[0]], minlength=len(component_ids))[components]
        // 2
        - atom_counts
        + 1
    )
    scaffold_ids = _morgan_hashes(
        bonds,
        component_ids,
        mix64(symbols << 32 | _ring_closure_depths(bonds, len(component_ids))),
    )[components]

    # Salts can contain rings too, so keep only the largest connected component of each molecule.
    ranking = np.lexsort((scaffold_ids, -atom_counts, mol_ids[components]))
    largest_idx = pa.array(ranking).take(
        pc.index_in(np.arange(len(structures)), pa.array(mol_ids[components][ranking]))
    )
    fields = {
        "scaffold_id": pa.array(scaffold_ids).cast("string"),
        "rings": ring_counts.astype("i4"),
        "atoms": atom_counts.astype("i4"),
    }
    return struct_array(
        **{name: pa.array(column).take(largest_idx) for name, column in fields.items()}
    )


def _parse_bonds(
    mol_ids: np.ndarray,
    token_types: np.ndarray,
    symbols: np.ndarray,
    bond_orders: np.ndarray,
) -> np.ndarray:
    """Parse bonds from tokens, skipping molecules with a branch or ring that is unclosed or not attached to an atom."""
    positions = np.arange(len(token_types))
    is_mol_start = is_first(mol_ids)
    depth_delta = (token_types == b"(").astype(np.int64) - (token_types == b")")
    depth = np.cumsum(depth_delta)
    paren_idx = np.flatnonzero(depth_delta)
    ring_idx = np.flatnonzero(token_types == b"0")
    branch_start, branch_end, unmatched_parens = _pair_delimiters(
        paren_idx, mol_ids, depth + (depth_delta < 0)
    )
    ring_start, ring_end, unclosed_rings = _pair_delimiters(ring_idx, mol_ids, symbols)

    # Resolve the atom the next one would bond to: inherited from the previous token, or from the matching "(" for ")".
    anchor = np.where(
        (token_types == b"A") | (token_types == b".") | is_mol_start,
        positions,
        positions - 1,
    )
    anchor[branch_end] = branch_start
    while not np.array_equal(anchor, anchor[anchor]):
        anchor = anchor[anchor]
    prev_anchor = np.roll(anchor, 1)
    is_attached = ~is_mol_start & (token_types[prev_anchor] == b"A")

    chain_atoms = np.flatnonzero((token_types == b"A") & is_attached)
    closures = [
        prev_anchor[ring_start],
        prev_anchor[ring_end],
        np.maximum(bond_orders[ring_start], bond_orders[ring_end]),
    ]
    bonds = np.hstack(
        [closures, [prev_anchor[chain_atoms], chain_atoms, bond_orders[chain_atoms]]]
    )
    dangling_tokens = np.flatnonzero(
        ~is_attached & np.isin(token_types, [b"(", b")", b".", b"0"])
    )
    invalid_mol_ids = mol_ids[
        np.concatenate(
            [
                unmatched_parens,
                unclosed_rings,
                dangling_tokens,
                branch_start[depth_delta[branch_start] < 0],
            ]
        )
    ]
    bonds = bonds[
        :,
        (bonds[0] != bonds[1])
        & ~np.isin(mol_ids[np.concatenate([ring_start, chain_atoms])], invalid_mol_ids),
    ]
    return bonds[
        :,
        np.unique(
            bonds[:2].min(axis=0) * len(token_types) + bonds[:2].max(axis=0),
            return_index=True,
        )[1],
    ]


def _pair_delimiters(
    positions: np.ndarray, mol_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair consecutive delimiters per molecule and key. Return opening, closing and unpaired (odd group) positions."""
    positions = positions[np.lexsort((keys[positions], mol_ids[positions]))]
    group_ids = np.cumsum(is_first(mol_ids[positions]) | is_first(keys[positions]))
    is_unpaired = np.bincount(group_ids)[group_ids] % 2 == 1
    return (
        positions[~is_unpaired][::2],
        positions[~is_unpaired][1::2],
        positions[is_unpaired],
    )


def _prune_side_chains(bonds: np.ndarray, mol_ids: np.ndarray) -> np.ndarray:
    """Iteratively remove terminal atoms. Fully pruned molecules are excluded from later iterations."""
    scaffold_bonds = [bonds[:, :0]]
    while bonds.size:
        _, atom_idx, degree = np.unique(
            bonds[:2], return_inverse=True, return_counts=True
        )
        is_terminal = (degree[atom_idx] == 1).any(axis=0)
        needs_pruning = np.isin(mol_ids[bonds[0]], mol_ids[bonds[0, is_terminal]])
        scaffold_bonds.append(bonds[:, ~needs_pruning])
        bonds = bonds[:, needs_pruning & ~is_terminal]
    return np.hstack(scaffold_bonds)


def _ring_closure_depths(bonds: np.ndarray, num_tokens: int) -> np.ndarray:
    """Count the steps until two walks from each branching atom meet, to distinguish fused rings from linked rings."""
    degree = np.bincount(bonds[0], minlength=num_tokens)
    bond_offsets = sizes_to_offsets(degree)
    depths = np.zeros(num_tokens, np.uint64)
    steps = 0
    source = previous = current = np.flatnonzero(degree > 2)
    while len(source):
        walk_idx = parent_indices(degree[current])
        neighbors = bonds[1, concat_ranges(bond_offsets[current], degree[current])]
        is_forward = neighbors != previous[walk_idx]
        prev_frontier = source * num_tokens + current
        source, previous, current, steps = (
            source[walk_idx][is_forward],
            current[walk_idx][is_forward],
            neighbors[is_forward],
            steps + 2,
        )
        frontier, counts = np.unique(source * num_tokens + current, return_counts=True)
        depths[frontier[counts > 1] // num_tokens] = steps
        depths[frontier[np.isin(frontier, prev_frontier)] // num_tokens] = steps - 1
        source, previous, current = (
            column[depths[source] == 0] for column in (source, previous, current)
        )
    return depths


def _morgan_hashes(
    bonds: np.ndarray, component_ids: np.ndarray, atom_hashes: np.ndarray
) -> np.ndarray:
    """Hash each component, expanding atom neighborhoods until no new atom classes appear (Morgan algorithm)."""
    component_hashes = np.zeros_like(atom_hashes)
    class_counts = np.zeros_like(component_ids)
    while bonds.size:
        bond_offsets = np.flatnonzero(is_first(bonds[0]))
        atoms = bonds[0, bond_offsets]
        neighbor_hashes = np.add.reduceat(
            mix64(atom_hashes[bonds[1]] + bonds[2].astype(np.uint64)), bond_offsets
        )
        atom_hashes[atoms] = mix64(atom_hashes[atoms] + neighbor_hashes)
        atoms = atoms[np.lexsort((atom_hashes[atoms], component_ids[atoms]))]
        is_component_start = is_first(component_ids[atoms])
        components = component_ids[atoms][is_component_start]
        starts = np.flatnonzero(is_component_start)
        new_class_counts = count_true(
            is_component_start | is_first(atom_hashes[atoms]),
            np.append(starts, len(atoms)),
        )
        unconverged = components[new_class_counts > class_counts[components]]
        component_hashes[components], class_counts[components] = (
            np.add.reduceat(atom_hashes[atoms], starts),
            new_class_counts,
        )
        bonds = bonds[:, np.isin(component_ids[bonds[0]], unconverged)]
    return component_hashes
