-- Every field of every CSV file, by line (0 is the header) and place in the line.
WITH split AS (
    SELECT file_name,
           regexp_extract_all(rtrim(content, chr(13) || chr(10)) || chr(10),
                              '("([^"]|"")*"|[^,"\r\n]*)(,|\r?\n)') AS tokens
    FROM raw_exports
    WHERE ends_with(file_name, '.csv') AND content <> ''
), tokens AS (
    SELECT file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS number FROM split
), lines AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_name ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
)
SELECT file_name, line, row_number() OVER (PARTITION BY file_name, line ORDER BY number) AS place,
       nullif(if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written), '') AS text
FROM lines
