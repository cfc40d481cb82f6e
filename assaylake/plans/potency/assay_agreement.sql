-- uses: assay_cells
SELECT target_chembl_id, assay_a, assay_b, count(*) AS shared, avg(difference) AS mean_difference,
       max(difference) AS max_difference, count(*) FILTER (difference >= 1) AS tenfold_apart
FROM (SELECT target_chembl_id, a.assay_chembl_id AS assay_a, b.assay_chembl_id AS assay_b,
             round(abs(a.pchembl - b.pchembl), 6) AS difference
      FROM assay_cells a JOIN assay_cells b USING (target_chembl_id, id_farmaco))
WHERE assay_a < assay_b
GROUP BY target_chembl_id, assay_a, assay_b
HAVING shared >= 5
