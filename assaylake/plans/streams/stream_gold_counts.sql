-- uses: current_gold
SELECT diana_objetivo, nivel_potencia, count(*) AS total, avg(pchembl) AS potencia_media
FROM current_gold
WHERE update_id IS NOT NULL
GROUP BY diana_objetivo, nivel_potencia
