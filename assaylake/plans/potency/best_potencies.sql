-- uses: measurements
SELECT id_farmaco, target_chembl_id, max(pchembl) AS pchembl FROM measurements GROUP BY ALL
