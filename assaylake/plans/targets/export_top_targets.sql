-- uses: top_hundred
SELECT disease_id, rank, ensembl_id, gene_symbol, gene_name, score_overall, score_genetic, score_clinical,
       score_literature, raw_datatype_scores
FROM top_hundred
