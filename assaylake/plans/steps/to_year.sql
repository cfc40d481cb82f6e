-- uses: typed_activities
SELECT activity_id, document_year, year FROM typed_activities
