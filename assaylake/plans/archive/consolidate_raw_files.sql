-- uses: consolidated_records
SELECT * EXCLUDE (file_name, line) FROM consolidated_records
