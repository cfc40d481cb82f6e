-- uses: current_entries
SELECT disease_id, pos, rank, target_id, symbol, name, target_class,
       printf('%.3f', score)::DOUBLE AS overall_score,
       printf('%.3f', source_genetic)::DOUBLE AS genetic_score,
       printf('%.3f', source_clinical)::DOUBLE AS clinical_score,
       printf('%.3f', source_literature)::DOUBLE AS literature_score,
       CASE WHEN genetic_score > 0.3 THEN '🟢 High Genetic Support (Emerging)'
            WHEN clinical_score > 0.4 AND genetic_score < 0.1 THEN '🔴 Clinically Exploited (Low Genetics)'
            WHEN literature_score > 0.4 THEN '🟡 Literature-Driven Target'
            ELSE '⚪ Under Investigation' END AS category
FROM current_entries
