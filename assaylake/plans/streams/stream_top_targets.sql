-- uses: top_hundred
SELECT disease_id, rank, ensembl_id, gene_symbol, score_overall, score_genetic, score_clinical, score_literature,
       response_id
FROM top_hundred
