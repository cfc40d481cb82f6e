-- uses: consolidate_raw_files
SELECT diana_objetivo, files, raw_rows, coalesce(total, 0) AS total, potencia_media
FROM (SELECT diana_objetivo, count(DISTINCT f.file_name) AS files, count(r.file_name) AS raw_rows
      FROM panel_files f LEFT JOIN raw_records r ON r.file_name = f.file_name GROUP BY ALL)
LEFT JOIN (SELECT diana_objetivo, count(*) AS total, avg(pchembl) AS potencia_media
           FROM consolidate_raw_files GROUP BY ALL) USING (diana_objetivo)
