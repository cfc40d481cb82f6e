-- uses: drug_answers
SELECT target_id, response_id, fetched_at, age, pos,
       entry ->> '$.drug.name' AS drug_name,
       entry ->> '$.drug.drugType' AS drug_type,
       (entry ->> '$.drug.maximumClinicalTrialPhase')::DOUBLE AS drug_max_phase,
       (entry ->> 'phase')::DOUBLE AS trial_phase,
       coalesce(nullif(entry ->> 'status', ''), 'Unknown') AS trial_status
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER - 1 AS pos FROM drug_answers)
