-- uses: discover_targets, measurements
WITH genes AS (
    SELECT lower(target_gene_name) AS gene, arg_min(target_chembl_id, pos) AS target_chembl_id
    FROM target_dictionary GROUP BY ALL
), panels AS (
    SELECT DISTINCT disease_id, target_chembl_id FROM discover_targets JOIN genes ON lower(symbol) = gene
), hits AS (
    SELECT id_farmaco, target_chembl_id, max(pchembl) AS potency FROM measurements GROUP BY ALL HAVING potency >= 7
)
SELECT disease_id,
       row_number() OVER (PARTITION BY disease_id ORDER BY count(*) DESC, min(potency) DESC, id_farmaco)::INTEGER AS rank,
       id_farmaco, count(*) AS num_dianas,
       '[' || string_agg('''' || target_chembl_id || '''', ', ' ORDER BY target_chembl_id) || ']' AS lista_dianas,
       min(potency) AS weakest_pchembl, count(*) OVER (PARTITION BY disease_id) AS candidates
FROM panels JOIN hits USING (target_chembl_id)
GROUP BY disease_id, id_farmaco
HAVING count(*) >= 2
QUALIFY rank <= 10
