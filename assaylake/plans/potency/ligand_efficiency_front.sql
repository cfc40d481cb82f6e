-- uses: measurements
WITH points AS (
    SELECT activity_id, target_chembl_id, id_farmaco, pchembl, try_cast(ligand_efficiency.lle AS DOUBLE) AS lle
    FROM measurements
    WHERE regexp_full_match(ligand_efficiency.lle, '-?[0-9]+(\.[0-9]+)?')
)
SELECT * FROM points p
WHERE NOT EXISTS (SELECT 1 FROM points q
                  WHERE q.target_chembl_id = p.target_chembl_id AND q.pchembl >= p.pchembl AND q.lle >= p.lle
                    AND (q.pchembl > p.pchembl OR q.lle > p.lle))
