-- uses: entries_by_datatype
SELECT *, row_number() OVER (PARTITION BY disease_id ORDER BY score_overall DESC NULLS LAST, pos)::INTEGER AS rank
FROM entries_by_datatype
WHERE raw_rank <= 100
