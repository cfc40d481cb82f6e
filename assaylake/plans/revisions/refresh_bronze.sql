-- uses: bronze_rows, current_records
SELECT * FROM (
    SELECT diana_objetivo, activity_id, molecule_chembl_id, standard_value, pchembl_value, 1 AS run FROM bronze_rows
    UNION ALL
    SELECT diana_objetivo, activity_id, molecule_chembl_id, standard_value, pchembl_value, 2
    FROM current_records JOIN panel USING (target_chembl_id)
    WHERE standard_type = 'IC50' AND standard_units = 'nM'
)
QUALIFY run = max(run) OVER (PARTITION BY diana_objetivo)
