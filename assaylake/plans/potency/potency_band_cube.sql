-- uses: silver_rows
SELECT ['cell', 'target', 'band', 'all'][grouping(diana_objetivo, nivel_potencia) + 1] AS level,
       diana_objetivo, nivel_potencia, count(*) AS total, count(DISTINCT id_farmaco) AS molecules,
       avg(pchembl) AS potencia_media
FROM silver_rows
GROUP BY CUBE (diana_objetivo, nivel_potencia)
HAVING total > 0
