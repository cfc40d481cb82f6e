-- uses: typed_activities
SELECT activity_id, nombre, anio FROM typed_activities
