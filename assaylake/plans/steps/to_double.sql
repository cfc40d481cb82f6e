-- uses: typed_activities
SELECT activity_id, standard_value, pchembl_value, ic50_nm, pchembl FROM typed_activities
