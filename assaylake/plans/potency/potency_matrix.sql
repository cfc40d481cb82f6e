-- uses: label_potencies
WITH molecules AS (
    SELECT id_farmaco, count(*)::INTEGER AS tested, max(pchembl) AS best_pchembl, min(pchembl) AS worst_pchembl,
           map(list(diana_objetivo),
               list(CASE WHEN pchembl >= 7 THEN 'A' WHEN pchembl >= 5 THEN 'M' ELSE 'B' END)) AS letters,
           (SELECT list(p.diana_objetivo ORDER BY panel_pos) FROM panel p) AS labels
    FROM label_potencies
    GROUP BY id_farmaco
)
SELECT id_farmaco, array_to_string([coalesce(letters[entry], '-') FOR entry IN labels], '') AS profile,
       tested, best_pchembl, worst_pchembl
FROM molecules
