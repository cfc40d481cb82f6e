SELECT CASE grouping(src_id, document_journal) WHEN 0 THEN 'journal' WHEN 1 THEN 'source' ELSE 'all' END AS level,
       src_id, document_journal, count(DISTINCT activity_id) AS records, count(*) - records AS redelivered,
       count(DISTINCT activity_id) FILTER (standard_relation <> '=') AS censored,
       count(DISTINCT activity_id) FILTER (data_validity_comment <> '') AS doubted,
       count(DISTINCT activity_id) FILTER (potential_duplicate = 1) AS flagged_duplicates,
       count(DISTINCT activity_id) FILTER (coalesce(pchembl_value, '') = '') AS without_pchembl
FROM activities
GROUP BY ROLLUP (src_id, document_journal)
