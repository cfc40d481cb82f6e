-- uses: entries_by_datatype
SELECT disease_id,
       row_number() OVER (PARTITION BY disease_id ORDER BY score_overall DESC NULLS LAST, pos)::INTEGER AS rank,
       ensembl_id, score_overall
FROM entries_by_datatype
