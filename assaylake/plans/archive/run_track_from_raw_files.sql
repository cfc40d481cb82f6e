-- uses: consolidate_raw_files
WITH raw AS (
    SELECT diana_objetivo, count(*) AS records FROM raw_records JOIN panel_files USING (file_name) GROUP BY ALL
), cleaned AS (
    SELECT diana_objetivo, count(*) AS kept, count(DISTINCT id_farmaco) FILTER (occurrences >= 2) AS recurring
    FROM (SELECT *, count(*) OVER (PARTITION BY id_farmaco) AS occurrences FROM consolidate_raw_files)
    GROUP BY ALL
)
SELECT diana_objetivo, coalesce(records, 0) AS bronze_rows, coalesce(kept, 0) AS silver_rows,
       coalesce(kept, 0) AS gold_rows, coalesce(recurring, 0) AS multitarget_molecules
FROM (SELECT upper(diana_objetivo) AS diana_objetivo FROM panel)
LEFT JOIN raw USING (diana_objetivo)
LEFT JOIN cleaned USING (diana_objetivo)
