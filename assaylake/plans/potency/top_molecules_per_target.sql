-- uses: measurements
SELECT target_chembl_id,
       row_number() OVER (
           PARTITION BY target_chembl_id ORDER BY max(pchembl) DESC, count(*) DESC, id_farmaco)::INTEGER AS rank,
       id_farmaco, max(pchembl) AS best_pchembl,
       first(activity_id ORDER BY pchembl DESC, activity_id) AS best_activity_id, count(*) AS measurements
FROM measurements
GROUP BY target_chembl_id, id_farmaco
QUALIFY rank <= 10
