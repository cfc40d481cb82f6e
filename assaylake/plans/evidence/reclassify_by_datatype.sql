-- uses: links, classified_entries
SELECT disease_id, l.target_id, l.symbol, category AS datasource_category,
       CASE WHEN printf('%.3f', genetic_association)::DOUBLE > 0.3 THEN '🟢 High Genetic Support (Emerging)'
            WHEN printf('%.3f', known_drug)::DOUBLE > 0.4 AND printf('%.3f', genetic_association)::DOUBLE < 0.1
                THEN '🔴 Clinically Exploited (Low Genetics)'
            WHEN printf('%.3f', literature)::DOUBLE > 0.4 THEN '🟡 Literature-Driven Target'
            ELSE '⚪ Under Investigation' END AS datatype_category
FROM links l JOIN classified_entries USING (disease_id, pos)
WHERE datasource_category <> datatype_category
