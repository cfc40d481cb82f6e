-- uses: build_silver
SELECT * EXCLUDE (activity_id) FROM build_silver
