SELECT panel_pos, diana_objetivo, target_chembl_id, activity_id, standard_type
FROM activities JOIN panel USING (target_chembl_id)
