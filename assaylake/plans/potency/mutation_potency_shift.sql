-- uses: measurements
WITH medians AS (
    SELECT target_chembl_id, id_farmaco, coalesce(assay_variant_mutation, '') AS mutation, median(pchembl) AS potency
    FROM measurements
    GROUP BY ALL
), shifts AS (
    SELECT target_chembl_id, m.mutation, id_farmaco, round(m.potency - n.potency, 6) AS shift
    FROM medians m JOIN medians n USING (target_chembl_id, id_farmaco)
    WHERE m.mutation <> '' AND n.mutation = ''
)
SELECT target_chembl_id, mutation, count(*) AS molecules, median(shift) AS median_shift,
       count(*) FILTER (shift <= -1) AS resistant, first(id_farmaco ORDER BY shift, id_farmaco) AS worst_molecule
FROM shifts
GROUP BY target_chembl_id, mutation
