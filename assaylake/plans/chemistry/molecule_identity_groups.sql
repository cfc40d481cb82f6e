WITH RECURSIVE facts AS (
    SELECT DISTINCT molecule_chembl_id AS id, parent_molecule_chembl_id AS parent, canonical_smiles AS smiles
    FROM activities
    WHERE molecule_chembl_id <> ''
), ties AS (
    SELECT id, id AS other FROM facts
    UNION SELECT id, parent FROM facts WHERE parent <> ''
    UNION SELECT parent, id FROM facts WHERE parent <> ''
    UNION SELECT a.id, b.id FROM facts a JOIN facts b USING (smiles) WHERE smiles <> ''
), reached AS (
    SELECT id, id AS origin FROM ties UNION SELECT other, origin FROM reached JOIN ties USING (id)
)
SELECT id AS molecule_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
