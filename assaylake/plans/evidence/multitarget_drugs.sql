-- uses: named_drugs
SELECT drug, count(DISTINCT target_id) AS targets, count(*) AS records, max(trial_phase) AS max_phase,
       count(DISTINCT target_id) FILTER (trial_phase >= 4) AS approved_targets,
       first(target_id ORDER BY held DESC, target_id) AS lead_target
FROM (SELECT *, count(*) OVER (PARTITION BY drug, target_id) AS held FROM named_drugs)
GROUP BY drug
HAVING targets >= 2
