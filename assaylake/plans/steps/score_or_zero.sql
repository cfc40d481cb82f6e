-- uses: current_entries
SELECT disease_id, pos, genetic_association, genetic_literature, known_drug, literature, affected_pathway,
       rna_expression, animal_model
FROM current_entries
