-- uses: silver_rows
WITH compounds AS (
    SELECT 'molecule' AS basis, id_farmaco AS compound_id, * FROM silver_rows
    UNION ALL SELECT 'parent', coalesce(nullif(parent_molecule_chembl_id, ''), id_farmaco), * FROM silver_rows
), labels AS (
    SELECT basis, compound_id, count(*) AS num_dianas,
           '[' || string_agg('''' || diana_objetivo || '''', ', ' ORDER BY pos) || ']' AS lista_dianas
    FROM (SELECT basis, compound_id, diana_objetivo, min(panel_pos) AS pos FROM compounds GROUP BY ALL)
    GROUP BY basis, compound_id
)
SELECT basis, compound_id, num_dianas, lista_dianas, count(*) AS num_apariciones,
       count(DISTINCT id_farmaco) AS forms, avg(pchembl) AS potencia_media
FROM compounds JOIN labels USING (basis, compound_id)
WHERE num_dianas >= 2
GROUP BY ALL
