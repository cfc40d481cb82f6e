-- uses: classified_entries
SELECT * EXCLUDE (rank, category) FROM classified_entries
