-- uses: measurements
WITH years AS (
    SELECT target_chembl_id, anio, count(*) AS measurements, avg(pchembl) AS potencia_media,
           count(DISTINCT id_farmaco) FILTER (anio = debut) AS new_molecules, max(pchembl) AS best
    FROM (SELECT *, min(anio) OVER (PARTITION BY target_chembl_id, id_farmaco) AS debut
          FROM measurements WHERE anio > 0)
    GROUP BY target_chembl_id, anio
)
SELECT * EXCLUDE (best), (sum(new_molecules) OVER so_far)::BIGINT AS known_molecules,
       max(best) OVER so_far AS best_so_far,
       best > coalesce(max(best) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS is_record
FROM years
WINDOW so_far AS (PARTITION BY target_chembl_id ORDER BY anio)
