-- uses: raw_cells
SELECT column_name, count(DISTINCT file_name) AS files, count(field) AS filled,
       CASE WHEN filled = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT *, if(line > 0, text, NULL) AS field FROM raw_cells)
GROUP BY column_name
