-- uses: build_silver, current_gold
SELECT diana_objetivo, activity_id,
       CASE WHEN o.pchembl IS NULL THEN 'insert' WHEN n.pchembl IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.pchembl AS old_pchembl, n.pchembl AS new_pchembl, o.nivel_potencia AS old_nivel,
       n.nivel_potencia AS new_nivel
FROM (SELECT DISTINCT * FROM build_silver) o FULL JOIN current_gold n USING (diana_objetivo, activity_id)
WHERE (o.id_farmaco, o.nombre, o.ic50_nm, o.pchembl, o.anio, o.smiles)
      IS DISTINCT FROM (n.id_farmaco, n.nombre, n.ic50_nm, n.pchembl, n.anio, n.smiles)
