-- uses: links, scan_known_drugs, measurements
WITH evidence AS (
    SELECT target_id, min(symbol) AS symbol, count(*) AS diseases, max(score) AS best_score FROM links GROUP BY ALL
), clinic AS (
    SELECT target_id, count(DISTINCT drug_name) AS drugs, max(trial_phase) AS max_phase
    FROM scan_known_drugs
    GROUP BY ALL
), chemistry AS (
    SELECT lower(target_gene_name) AS gene, count(DISTINCT id_farmaco) AS molecules,
           count(DISTINCT id_farmaco) FILTER (pchembl >= 7) AS potent_molecules, max(pchembl) AS best_pchembl
    FROM measurements JOIN target_dictionary USING (target_chembl_id)
    GROUP BY ALL
)
SELECT evidence.*, coalesce(drugs, 0) AS drugs, max_phase, coalesce(molecules, 0) AS molecules,
       coalesce(potent_molecules, 0) AS potent_molecules, best_pchembl
FROM evidence LEFT JOIN clinic USING (target_id) LEFT JOIN chemistry ON gene = lower(symbol)
