-- uses: assay_cells
WITH RECURSIVE ties AS (
    SELECT DISTINCT target_chembl_id, a.assay_chembl_id, b.assay_chembl_id AS other
    FROM assay_cells a JOIN assay_cells b USING (target_chembl_id, id_farmaco)
), reached AS (
    SELECT target_chembl_id, assay_chembl_id, min(other) AS origin FROM ties GROUP BY ALL
    UNION SELECT target_chembl_id, other, origin FROM reached JOIN ties USING (target_chembl_id, assay_chembl_id)
), members AS (
    SELECT target_chembl_id, assay_chembl_id, min(origin) AS network_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT target_chembl_id, network_id, count(DISTINCT assay_chembl_id) AS assays,
           count(DISTINCT id_farmaco) AS molecules
    FROM members JOIN assay_cells USING (target_chembl_id, assay_chembl_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (target_chembl_id, network_id)
