-- uses: measurements
WITH potencies AS (
    SELECT lower(target_gene_name) AS gene, target_organism AS organism, id_farmaco, max(pchembl) AS pchembl
    FROM measurements JOIN target_dictionary USING (target_chembl_id)
    WHERE target_gene_name <> '' AND target_organism <> ''
    GROUP BY ALL
)
SELECT gene, a.organism, count(*) AS molecules, avg(round(abs(a.pchembl - h.pchembl), 6)) AS mean_difference,
       count(*) FILTER (round(abs(a.pchembl - h.pchembl), 6) >= 1) AS tenfold_apart
FROM potencies a JOIN potencies h USING (gene, id_farmaco)
WHERE a.organism <> 'human' AND h.organism = 'human'
GROUP BY gene, a.organism
