-- uses: build_silver, current_gold
SELECT id_farmaco, count(*) FILTER (is_old) AS old_apariciones, count(*) FILTER (NOT is_old) AS num_apariciones,
       avg(pchembl) FILTER (NOT is_old) AS potencia_media,
       CASE WHEN old_apariciones < 2 THEN 'entered' WHEN num_apariciones < 2 THEN 'left' ELSE 'stayed' END AS movement
FROM (SELECT DISTINCT *, true AS is_old FROM build_silver
      UNION ALL BY NAME SELECT *, false AS is_old FROM current_gold)
GROUP BY id_farmaco
HAVING old_apariciones >= 2 OR num_apariciones >= 2
