-- uses: silver_rows
WITH labels AS (
    SELECT id_farmaco, '[' || string_agg('''' || diana_objetivo || '''', ', ' ORDER BY pos) || ']' AS lista_dianas
    FROM (SELECT id_farmaco, diana_objetivo, min(panel_pos) AS pos FROM silver_rows GROUP BY ALL)
    GROUP BY id_farmaco
)
SELECT id_farmaco, count(*) AS num_apariciones, lista_dianas, avg(pchembl) AS potencia_media,
       first(nombre ORDER BY panel_pos, activity_id) AS nombre
FROM silver_rows JOIN labels USING (id_farmaco)
GROUP BY id_farmaco, lista_dianas
