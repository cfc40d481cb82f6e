SELECT * EXCLUDE (ligand_efficiency), ligand_efficiency.* FROM activities
