WITH flat AS (
    SELECT COLUMNS(* EXCLUDE (ligand_efficiency))::VARCHAR,
           ligand_efficiency.bei AS "ligand_efficiency.bei", ligand_efficiency.le AS "ligand_efficiency.le",
           ligand_efficiency.lle AS "ligand_efficiency.lle", ligand_efficiency.sei AS "ligand_efficiency.sei"
    FROM activities
)
SELECT column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
       count(*) FILTER (cell = '') AS empty_rows, count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INTEGER AS max_length
FROM flat UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
