-- uses: build_silver
SELECT DISTINCT * FROM build_silver
