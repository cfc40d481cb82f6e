-- uses: classified_entries
SELECT * EXCLUDE (pos) FROM classified_entries WHERE rank <= 50
