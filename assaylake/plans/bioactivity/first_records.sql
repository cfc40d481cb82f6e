-- The first ten IC50 records of each target.
SELECT *, row_number() OVER (PARTITION BY target_chembl_id ORDER BY activity_id)::INTEGER AS rank
FROM activities
WHERE standard_type = 'IC50'
QUALIFY rank <= 10
