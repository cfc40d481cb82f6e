-- uses: discover_drug_landscape
SELECT target_category, trial_phase, count(*) AS records, count(DISTINCT target_id) AS targets,
       count(DISTINCT drug_name) AS drugs,
       count(*) FILTER (trial_status IN ('Terminated', 'Withdrawn', 'Suspended')) AS stopped,
       stopped / records AS stop_rate, records / sum(records) OVER (PARTITION BY target_category) AS phase_share
FROM discover_drug_landscape
GROUP BY target_category, trial_phase
