-- uses: discover_targets
SELECT category, count(*) AS targets FROM discover_targets GROUP BY category
